WITH nulls AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (public, source_date))) FROM activity_history
)
SELECT 'not_null' AS check_name, *
FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE failures)
UNION ALL
SELECT 'unique', 'id', count(id) - count(DISTINCT id) FROM activity_history
