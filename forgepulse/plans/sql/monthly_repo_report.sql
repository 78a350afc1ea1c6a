SELECT
    CAST(date_trunc('month', created_at) AS DATE) AS month,
    repo_id,
    count(*) AS events,
    CAST(sum(count_commits) AS BIGINT) AS commits,
    count(DISTINCT user_name) AS users,
    count(*) FILTER (org_exists) AS org_events
FROM (SELECT DISTINCT * EXCLUDE (source_date) FROM activity_history)
WHERE id IS NOT NULL AND created_at IS NOT NULL AND repo_id IS NOT NULL
GROUP BY ALL
