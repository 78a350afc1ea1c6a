WITH lake AS (
    SELECT * EXCLUDE (source_hour, line_id) FROM {{line_activity}}
), tagged AS (
    SELECT source_date, 'lake' AS tag FROM lake
    UNION ALL
    SELECT source_date, 'table' FROM activity_history
    UNION ALL
    SELECT source_date, 'missing' FROM (FROM lake EXCEPT ALL FROM activity_history)
    UNION ALL
    SELECT source_date, 'surplus' FROM (FROM activity_history EXCEPT ALL FROM lake)
)
SELECT
    source_date,
    count(*) FILTER (tag = 'lake') AS lake_rows,
    count(*) FILTER (tag = 'table') AS table_rows,
    count(*) FILTER (tag = 'missing') AS missing_rows,
    count(*) FILTER (tag = 'surplus') AS surplus_rows
FROM tagged
GROUP BY ALL
