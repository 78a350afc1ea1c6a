WITH different_rows AS (
    SELECT *, count(*) AS copies FROM activity_history GROUP BY ALL
), dated AS (
    SELECT *, min(source_date) OVER (PARTITION BY id) AS first_date FROM different_rows
)
SELECT
    source_date,
    CAST(sum(copies) AS BIGINT) AS stored_rows,
    count(*) AS distinct_rows,
    min(copies) AS times_loaded,
    count(DISTINCT id) FILTER (first_date < source_date) AS earlier_ids
FROM dated
GROUP BY ALL
