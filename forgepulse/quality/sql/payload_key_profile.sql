WITH entries AS (
    SELECT type, source_date, of_type, unnest(map_entries(payload), recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY type) AS of_type FROM lake_events)
)
SELECT
    type,
    key AS payload_key,
    count(*) AS events,
    count(*) - count(value) AS null_values,
    count(*) / max(of_type) AS coverage,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    min(source_date) AS first_date,
    max(source_date) AS last_date
FROM entries
GROUP BY ALL
