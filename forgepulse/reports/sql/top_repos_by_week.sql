WITH weekly AS (
    SELECT
        CAST(date_trunc('week', created_at) AS DATE) AS week,
        repo_id,
        last(repo_name ORDER BY created_at, repo_name) FILTER (repo_name IS NOT NULL) AS repo_name,
        count(*) AS events,
        CAST(sum(count_commits) AS BIGINT) AS commits,
        count(DISTINCT user_name) AS users
    FROM activity_history
    WHERE created_at IS NOT NULL AND repo_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    week,
    CAST(row_number() OVER (PARTITION BY week ORDER BY events DESC, repo_id) AS INTEGER) AS rank,
    * EXCLUDE (week)
FROM weekly
QUALIFY rank <= 10
