SELECT
    line_id,
    source_date,
    source_hour,
    line,
    CASE
        WHEN event IS NULL THEN 'unreadable'
        WHEN id IS NULL THEN 'no_id'
        WHEN type IS NULL THEN 'no_type'
        WHEN created_at IS NULL THEN 'no_time'
        WHEN user_name IS NULL THEN 'no_user'
        WHEN repo_id IS NULL THEN 'no_repo'
    END AS reason
FROM {{line_events}}
JOIN {{line_activity}} USING (line_id, source_date, source_hour)
WHERE reason IS NOT NULL
