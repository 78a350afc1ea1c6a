WITH counted AS (
    SELECT
        *,
        count(type) OVER (PARTITION BY user_name, type) AS of_type,
        count(repo_id) OVER (PARTITION BY user_name, repo_id) AS in_repo
    FROM activity_history
    WHERE user_name IS NOT NULL
)
SELECT
    user_name,
    count(*) AS events,
    CAST(sum(count_commits) AS BIGINT) AS commits,
    count(DISTINCT repo_id) AS repos,
    count(DISTINCT CAST(created_at AS DATE)) AS active_days,
    min(created_at) AS first_seen,
    max(created_at) AS last_seen,
    first(type ORDER BY of_type DESC, type) AS top_type,
    first(repo_id ORDER BY in_repo DESC, repo_id) AS top_repo_id,
    ends_with(user_name, '[bot]') AS is_bot
FROM counted
GROUP BY user_name
