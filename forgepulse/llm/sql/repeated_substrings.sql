-- Bytes are handled as pairs of hex digits.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(bytes))) AS place, unnest(bytes) AS byte FROM texts
), windows AS (
    SELECT
        *,
        string_agg(byte, '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING
        ) AS content
    FROM places
), repeats AS (
    SELECT
        doc_id,
        place,
        byte,
        len(content) = 200 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
            AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM repeats
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
