SELECT
    day AS source_date,
    CAST(hour AS INTEGER) AS hour,
    concat(day, '-', hour, '.json.gz') AS file_name,
    'https://files.forge.example/' || file_name AS url
FROM (SELECT day, unnest(range(24)) AS hour FROM {{loaded_span}})
