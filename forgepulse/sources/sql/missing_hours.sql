WITH hours AS (
    SELECT unnest(range(TIMESTAMP '2015-01-01', TIMESTAMP '2015-05-04', INTERVAL 1 HOUR)) AS start
), expected AS (
    SELECT
        CAST(start AS DATE) AS source_date,
        CAST(hour(start) AS INTEGER) AS hour,
        strftime(start, '%Y-%m-%d-%-H.json.gz') AS file_name
    FROM hours
)
SELECT expected.*, CASE WHEN size_bytes = 0 THEN 'empty' ELSE 'absent' END AS problem
FROM expected
LEFT JOIN lake_files ON file_path = concat('data/', source_date, '/', file_name)
WHERE coalesce(size_bytes, 0) = 0
