WITH scopes AS (
    SELECT
        CASE WHEN grouping(type) = 1 THEN 'table' ELSE 'type' END AS scope,
        type,
        max(created_at) FILTER (created_at <= TIMESTAMPTZ '2015-04-06 00:00:00+00') AS latest
    FROM activity_history
    GROUP BY ROLLUP (type)
)
SELECT
    *,
    date_sub('second', latest, TIMESTAMPTZ '2015-04-06 00:00:00+00') AS age_seconds,
    CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn'
        ELSE 'error' END AS status
FROM scopes
WHERE scope = 'table' OR type IS NOT NULL
