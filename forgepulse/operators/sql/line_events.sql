-- Each non-blank line, with its text as `event` if that is a JSON object.
SELECT
    *,
    concat(source_date, '-', source_hour, '.json.gz') AS file_name,
    CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS event
FROM event_lines
WHERE trim(line, ' ' || chr(9)) <> ''
