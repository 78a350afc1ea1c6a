WITH fields AS (
    SELECT source_date, entry.key AS field, entry.type AS json_kind
    FROM {{line_events}}, LATERAL json_each(event) AS entry
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT
    field,
    CASE WHEN json_kind = 'VARCHAR' THEN 'string'
        WHEN json_kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_kind)
        ELSE 'number' END AS kind,
    count(*) AS lines,
    min(source_date) AS first_date,
    max(source_date) AS last_date,
    field IN ('id', 'type', 'actor', 'repo', 'payload', 'public', 'created_at', 'org') AS in_schema
FROM fields
GROUP BY ALL
