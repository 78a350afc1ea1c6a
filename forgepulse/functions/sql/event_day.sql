SELECT id, strftime(created_at, '%Y-%m-%d') AS day FROM activity_history
