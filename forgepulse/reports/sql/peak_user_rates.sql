WITH counted AS (
    SELECT
        user_name,
        created_at,
        count(*) OVER (
            PARTITION BY user_name ORDER BY epoch_us(created_at)
            RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
        ) AS recent
    FROM (SELECT DISTINCT id, user_name, created_at FROM activity_history)
    WHERE id IS NOT NULL AND user_name IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    user_name,
    count(*) AS events,
    max(recent) AS peak_events,
    first(created_at ORDER BY recent DESC, created_at) AS peak_at
FROM counted
GROUP BY user_name
