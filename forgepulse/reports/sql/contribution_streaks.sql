WITH days AS (
    SELECT DISTINCT user_name, CAST(created_at AS DATE) AS day
    FROM activity_history
    WHERE user_name IS NOT NULL AND created_at IS NOT NULL AND count_commits > 0
), starts AS (
    SELECT user_name, day AS start FROM days EXCEPT SELECT user_name, day + 1 FROM days
), streaks AS (
    SELECT days.user_name, start, max(day) AS finish, count(*) AS length
    FROM days ASOF JOIN starts ON days.user_name = starts.user_name AND day >= start
    GROUP BY ALL
)
SELECT
    user_name,
    CAST(sum(length) AS INTEGER) AS commit_days,
    CAST(count(*) AS INTEGER) AS streaks,
    CAST(max(length) AS INTEGER) AS longest_days,
    first(start ORDER BY length DESC, start) AS longest_start,
    first(finish ORDER BY length DESC, start) AS longest_end
FROM streaks
GROUP BY user_name
