SELECT
    source_date,
    count(*) AS events,
    CAST(sum(count_commits) AS BIGINT) AS commits,
    count(DISTINCT user_name) AS users,
    count(DISTINCT repo_id) AS repos,
    count(*) FILTER (org_exists) AS org_events
FROM activity_history
GROUP BY ALL
