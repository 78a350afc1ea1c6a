WITH hours AS (
    SELECT unnest(range(TIMESTAMP '2015-01-05', TIMESTAMP '2015-01-12', INTERVAL 1 HOUR)) AS start
), cells AS (
    SELECT
        unnest([false, true]) AS org_exists,
        dayname(start) AS weekday,
        CAST(hour(start) AS INTEGER) AS hour
    FROM hours
), counted AS (
    SELECT
        cells.*,
        count(created_at) AS events,
        CAST(coalesce(sum(count_commits), 0) AS BIGINT) AS commits,
        count(DISTINCT user_name) AS users
    FROM cells
    LEFT JOIN activity_history history
        ON history.org_exists = cells.org_exists
        AND dayname(created_at) = weekday AND hour(created_at) = cells.hour
    GROUP BY ALL
)
SELECT *, events / nullif(sum(events) OVER (PARTITION BY org_exists), 0) AS share FROM counted
