SELECT
    org.id AS org_id,
    last(org.login ORDER BY created_at, org.login)
        FILTER (org.login IS NOT NULL AND created_at IS NOT NULL) AS org_login,
    count(*) AS events,
    CAST(sum(count_commits) AS BIGINT) AS commits,
    count(DISTINCT repo_id) AS repos,
    count(DISTINCT actor_id) AS users,
    users - count(DISTINCT actor_id) FILTER (type = 'PushEvent') AS outside_users
FROM {{event_details}}
WHERE org.id IS NOT NULL
GROUP BY 1
