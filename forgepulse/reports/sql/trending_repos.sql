WITH daily AS (
    SELECT CAST(created_at AS DATE) AS day, repo_id, count(DISTINCT user_name) AS stars
    FROM activity_history
    WHERE type = 'WatchEvent' AND created_at IS NOT NULL AND repo_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, CAST(coalesce(sum(earlier.stars), 0) AS BIGINT) AS prior_stars
    FROM daily today
    LEFT JOIN daily earlier
        ON earlier.repo_id = today.repo_id AND today.day - earlier.day BETWEEN 1 AND 7
    GROUP BY ALL
), scored AS (
    SELECT *, 7 * stars - prior_stars AS score FROM compared WHERE score > 0
)
SELECT
    day,
    CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, repo_id) AS INTEGER) AS rank,
    * EXCLUDE (day)
FROM scored
QUALIFY rank <= 10
