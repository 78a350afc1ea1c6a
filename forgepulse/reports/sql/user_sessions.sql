WITH paused AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY user_name ORDER BY created_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM activity_history
    WHERE user_name IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT
        *,
        1 + sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_name ORDER BY created_at) AS n
    FROM paused
)
SELECT
    user_name,
    CAST(n AS INTEGER) AS session_no,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS events,
    CAST(sum(count_commits) AS BIGINT) AS commits,
    count(DISTINCT repo_id) AS repos
FROM numbered
GROUP BY ALL
