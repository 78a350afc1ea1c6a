-- The activity row of each non-blank line, then where the line came from.
SELECT
    event ->> '$.id' AS id,
    event ->> '$.type' AS type,
    CASE WHEN json_type(event, '$.public') = 'BOOLEAN' THEN (event ->> '$.public') = 'true' END
        AS public,
    CASE WHEN regexp_matches(event ->> '$.created_at', '^[\d-]{10}T[\d:.]{5,}(Z|[+-][\d:]+)$')
        THEN TRY_CAST(regexp_replace(event ->> '$.created_at', '(T..:..)([Z+-])', '\1:00\2')
            AS TIMESTAMPTZ) END AS created_at,
    event ->> '$.actor.login' AS user_name,
    CASE WHEN json_type(event, '$.repo.id') LIKE '%BIGINT'
        THEN TRY_CAST(event ->> '$.repo.id' AS BIGINT) END AS repo_id,
    string_split(event ->> '$.repo.name', '/')[2] AS repo_name,
    coalesce(json_type(event, '$.org') = 'OBJECT', false) AS org_exists,
    coalesce(TRY_CAST(regexp_extract(event ->> '$.payload.size', '^\d+$') AS BIGINT), 0)
        AS count_commits,
    source_date,
    source_hour,
    line_id
FROM {{line_events}}
