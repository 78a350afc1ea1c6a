SELECT
    id,
    type,
    public,
    created_at,
    actor.login AS user_name,
    repo.id AS repo_id,
    string_split(repo.name, '/')[2] AS repo_name,
    org IS NOT NULL AS org_exists,
    count_commits,
    source_date
FROM {{event_details}}
