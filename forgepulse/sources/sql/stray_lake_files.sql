WITH named AS (
    SELECT
        file_path,
        size_bytes,
        parse_filename(file_path) AS name,
        try_strptime(regexp_extract(name, '(\d{4}-\d\d-\d\d-\d\d?)\.json\.gz', 1), '%Y-%m-%d-%H')
            AS meant,
        strftime(meant, 'data/%Y-%m-%d/%Y-%m-%d-%-H.json.gz') AS intended_path
    FROM lake_files
    WHERE file_path LIKE 'data/%'
)
SELECT
    file_path,
    size_bytes,
    CASE
        WHEN name[1] IN ('_', '.') OR name LIKE '%.tmp' THEN 'temporary'
        WHEN meant IS NULL THEN 'unknown'
        WHEN regexp_matches(name, '\.gz\.\d+$') THEN 'second_copy'
        WHEN name LIKE '%-0_.json.gz' THEN 'padded_hour'
        WHEN name = parse_filename(intended_path) THEN 'wrong_folder'
        ELSE 'unknown'
    END AS kind,
    intended_path,
    meant IS NOT NULL
        AND intended_path NOT IN (SELECT file_path FROM lake_files WHERE size_bytes > 0)
        AS fills_gap
FROM named
WHERE file_path IS DISTINCT FROM intended_path
