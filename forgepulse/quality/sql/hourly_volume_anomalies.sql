WITH counted AS (
    SELECT hour_start, count(created_at) AS events
    FROM range(TIMESTAMPTZ '2015-01-05', TIMESTAMPTZ '2015-04-06', INTERVAL 1 HOUR)
        AS hours(hour_start)
    LEFT JOIN activity_history ON date_trunc('hour', created_at) = hour_start
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        quantile_disc(events, 0.5) OVER (PARTITION BY dayname(hour_start), hour(hour_start))
            AS baseline
    FROM counted
)
SELECT
    *,
    CASE WHEN 2 * events < baseline THEN 'low' WHEN 2 * events > 3 * baseline THEN 'high'
        ELSE 'normal' END AS status
FROM compared
