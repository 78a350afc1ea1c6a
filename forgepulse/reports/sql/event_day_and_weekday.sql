SELECT id, created_at, strftime(created_at, '%Y-%m-%d') AS day, dayname(created_at) AS weekday
FROM activity_history
