WITH stars AS (
    SELECT repo_id, user_name, min(created_at) AS starred_at
    FROM activity_history
    WHERE type = 'WatchEvent'
        AND repo_id IS NOT NULL AND user_name IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), in_time AS (
    SELECT
        repo_id,
        user_name,
        min(created_at) FILTER (type = 'ForkEvent') AS first_fork,
        max(created_at) FILTER (type = 'PullRequestEvent') AS last_pull
    FROM stars JOIN activity_history USING (repo_id, user_name)
    WHERE created_at BETWEEN starred_at AND starred_at + INTERVAL 336 HOUR
    GROUP BY ALL
)
SELECT
    repo_id,
    count(*) AS starred,
    count(first_fork) AS forked,
    count(*) FILTER (last_pull >= first_fork) AS pulled
FROM in_time
GROUP BY repo_id
