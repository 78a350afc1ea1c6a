-- Every day from the first lake day in the warehouse to the last.
SELECT CAST(unnest(generate_series(min(source_date), max(source_date), INTERVAL 1 DAY)) AS DATE)
    AS day
FROM activity_history
