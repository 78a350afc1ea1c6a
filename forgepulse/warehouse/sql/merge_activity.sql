WITH winners AS (
    SELECT * EXCLUDE (source_hour, line_id)
    FROM {{line_activity}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY source_date DESC, source_hour DESC, line_id DESC
    ) = 1
)
SELECT * FROM activity_history ANTI JOIN winners USING (id)
UNION ALL
SELECT * FROM winners
