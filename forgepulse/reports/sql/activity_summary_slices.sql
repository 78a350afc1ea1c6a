WITH copies AS (
    SELECT
        *,
        unnest([
            'total', 'day', 'weekday', 'type', 'user', 'repo', 'org', 'day_org', 'weekday_type',
            'user_repo'
        ]) AS slice
    FROM activity_history
)
SELECT
    slice,
    CASE WHEN slice LIKE 'day%' THEN strftime(created_at, '%Y-%m-%d') END AS day,
    CASE WHEN slice LIKE 'weekday%' THEN dayname(created_at) END AS weekday,
    CASE WHEN slice LIKE '%type' THEN type END AS type,
    CASE WHEN slice LIKE 'user%' THEN user_name END AS user_name,
    CASE WHEN slice LIKE '%repo' THEN repo_id END AS repo_id,
    CASE WHEN slice LIKE '%org' THEN org_exists END AS org_exists,
    count(*) AS events,
    CAST(sum(count_commits) AS BIGINT) AS commits,
    count(DISTINCT copies.user_name) AS users,
    count(DISTINCT copies.repo_id) AS repos,
    count(*) FILTER (copies.org_exists) AS org_events
FROM copies
GROUP BY ALL
