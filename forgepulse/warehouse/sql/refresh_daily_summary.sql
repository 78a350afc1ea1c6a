SELECT CAST(day AS DATE) AS event_date, * EXCLUDE (day, weekday) FROM {{activity_summary}}
