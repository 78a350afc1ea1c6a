WITH raw AS (
    SELECT
        id, type, public, created_at, actor.login AS user_name, repo.id AS repo_id,
        string_split(repo.name, '/')[2] AS repo_name, org IS NOT NULL AS org_exists, count_commits,
        source_date, actor.id AS actor_id, repo.name AS full_name, org.id AS org_id
    FROM {{event_details}}
    UNION ALL
    SELECT
        parsed.* EXCLUDE (source_hour, line_id),
        CASE WHEN json_type(event, '$.actor.id') LIKE '%BIGINT'
            THEN TRY_CAST(event ->> '$.actor.id' AS BIGINT) END,
        event ->> '$.repo.name',
        CASE WHEN json_type(event, '$.org.id') LIKE '%BIGINT'
            THEN TRY_CAST(event ->> '$.org.id' AS BIGINT) END
    FROM {{line_activity}} parsed JOIN {{line_events}} lines ON parsed.line_id = lines.line_id
), found AS (
    SELECT
        to_json((id, type, public, created_at, user_name, repo_id, repo_name, org_exists,
                 count_commits, source_date)) AS whole_row,
        CASE WHEN count(DISTINCT actor_id) = 1 THEN min(actor_id) END AS actor_id,
        CASE WHEN count(DISTINCT owner) = 1 THEN min(owner) END AS repo_owner,
        CASE WHEN count(DISTINCT org_id) = 1 THEN min(org_id) END AS org_id
    FROM (
        SELECT *, CASE WHEN contains(full_name, '/') THEN split_part(full_name, '/', 1) END AS owner
        FROM raw WHERE id IS NOT NULL
    )
    GROUP BY whole_row
)
SELECT stored.*, actor_id, repo_owner, org_id
FROM (FROM activity_history UNION ALL FROM {{flatten_events}}) stored
LEFT JOIN found ON whole_row = to_json((id, type, public, created_at, user_name, repo_id, repo_name,
                                        org_exists, count_commits, source_date))
