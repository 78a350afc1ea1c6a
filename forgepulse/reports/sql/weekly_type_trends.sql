WITH weekly AS (
    SELECT CAST(date_trunc('week', created_at) AS DATE) AS week, type, count(*) AS events
    FROM activity_history
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.events / sum(this.events) OVER (PARTITION BY this.week) AS share,
    coalesce(earlier.events, 0) AS previous_events,
    (this.events - earlier.events) / earlier.events AS growth
FROM weekly this
LEFT JOIN weekly earlier
    ON earlier.week = this.week - 7 AND earlier.type IS NOT DISTINCT FROM this.type
