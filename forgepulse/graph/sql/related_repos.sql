WITH stars AS (
    SELECT user_name, repo_id, count(*) OVER (PARTITION BY repo_id) AS fans
    FROM activity_history
    WHERE type = 'WatchEvent' AND user_name IS NOT NULL AND repo_id IS NOT NULL
    GROUP BY user_name, repo_id
)
SELECT
    a.repo_id,
    CAST(row_number() OVER (PARTITION BY a.repo_id ORDER BY count(*) DESC, b.repo_id) AS INTEGER)
        AS rank,
    b.repo_id AS related_repo_id,
    count(*) AS shared_users,
    count(*) / (a.fans + b.fans - count(*)) AS similarity
FROM stars a JOIN stars b ON a.user_name = b.user_name AND a.repo_id <> b.repo_id
GROUP BY a.repo_id, b.repo_id, a.fans, b.fans
HAVING count(*) >= 2
QUALIFY rank <= 5
