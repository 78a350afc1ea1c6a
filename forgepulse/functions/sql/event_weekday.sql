SELECT id, dayname(created_at) AS weekday FROM activity_history
