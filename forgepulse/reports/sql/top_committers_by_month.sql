WITH monthly AS (
    SELECT
        CAST(date_trunc('month', created_at) AS DATE) AS month,
        ends_with(user_name, '[bot]') AS is_bot,
        user_name,
        CAST(sum(count_commits) AS BIGINT) AS commits,
        count(DISTINCT repo_id) AS repos
    FROM activity_history
    WHERE created_at IS NOT NULL AND user_name IS NOT NULL AND count_commits > 0
    GROUP BY ALL
)
SELECT
    month,
    is_bot,
    CAST(row_number() OVER (PARTITION BY month, is_bot ORDER BY commits DESC, user_name) AS INTEGER)
        AS rank,
    user_name,
    commits,
    repos,
    commits / sum(commits) OVER (PARTITION BY month) AS share
FROM monthly
QUALIFY rank <= 20
