SELECT DISTINCT
    repo_id,
    CAST(created_at AS DATE) AS day,
    count(*) OVER (PARTITION BY repo_id, day) AS events,
    CAST(sum(count_commits) OVER so_far AS BIGINT) AS total_commits,
    count(*) FILTER (type = 'WatchEvent') OVER so_far AS total_stars,
    count(DISTINCT user_name) OVER so_far AS total_users
FROM activity_history
WHERE repo_id IS NOT NULL AND created_at IS NOT NULL
WINDOW so_far AS (PARTITION BY repo_id ORDER BY CAST(created_at AS DATE))
