WITH weeks AS (
    SELECT user_name, CAST(date_trunc('week', created_at) AS DATE) AS week
    FROM activity_history
    WHERE user_name IS NOT NULL AND created_at IS NOT NULL
), members AS (
    SELECT user_name, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS size
    FROM weeks
    GROUP BY user_name
)
SELECT
    cohort_week,
    CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
    count(DISTINCT user_name) AS active_users,
    max(size) AS cohort_users,
    active_users / cohort_users AS retention
FROM weeks JOIN members USING (user_name)
GROUP BY 1, 2
