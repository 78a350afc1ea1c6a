SELECT line_id, event ->> '$.created_at' AS written, created_at
FROM event_lines
LEFT JOIN {{line_events}} USING (line_id)
LEFT JOIN {{line_activity}} USING (line_id)
