WITH arrivals AS (
    SELECT
        CAST(created_at AS DATE) AS event_date,
        CAST(source_date - CAST(created_at AS DATE) AS INTEGER) AS lag_days,
        count(*) AS events
    FROM activity_history
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(events) OVER (PARTITION BY event_date ORDER BY lag_days)
        / sum(events) OVER (PARTITION BY event_date) AS complete_share
FROM arrivals
