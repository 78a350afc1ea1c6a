SELECT
    source_date,
    CAST(created_at AS DATE) AS event_date,
    count(*) AS events,
    CAST(sum(count_commits) AS BIGINT) AS commits,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM activity_history
GROUP BY ALL
