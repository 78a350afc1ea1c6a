SELECT
    day,
    count(DISTINCT user_name) FILTER (day = active_on) AS users_1d,
    count(DISTINCT user_name) FILTER (day - active_on < 7) AS users_7d,
    count(DISTINCT user_name) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM {{loaded_span}}
LEFT JOIN (SELECT DISTINCT user_name, CAST(created_at AS DATE) AS active_on FROM activity_history)
    ON active_on BETWEEN day - 27 AND day
GROUP BY day
