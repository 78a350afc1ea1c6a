SELECT * EXCLUDE (source_date), CAST(created_at AS DATE) AS event_date FROM activity_history
