WITH weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS week FROM {{loaded_span}}
), seen AS (
    SELECT DISTINCT repo_id, CAST(date_trunc('week', created_at) AS DATE) AS seen_in
    FROM activity_history
    WHERE repo_id IS NOT NULL
), states AS (
    SELECT
        week,
        repo_id,
        bool_or(seen_in = week) AS this_week,
        bool_or(seen_in = week - 7) AS last_week,
        bool_or(seen_in < week) AS earlier
    FROM weeks LEFT JOIN seen ON seen_in <= week
    GROUP BY ALL
)
SELECT
    week,
    count(*) FILTER (this_week) AS active,
    count(*) FILTER (this_week AND NOT earlier) AS new_repos,
    count(*) FILTER (this_week AND last_week) AS continuing,
    count(*) FILTER (this_week AND earlier AND NOT last_week) AS revived,
    count(*) FILTER (last_week AND NOT this_week) AS lapsed
FROM states
GROUP BY week
