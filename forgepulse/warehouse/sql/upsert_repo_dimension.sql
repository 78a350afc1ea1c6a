WITH both_inputs AS (
    SELECT *, false AS is_new FROM activity_history
    UNION ALL
    SELECT *, true FROM {{flatten_events}}
)
SELECT
    repo_id,
    last(repo_name ORDER BY created_at, repo_name) FILTER (repo_name <> '') AS repo_name,
    min(created_at) AS first_seen,
    max(created_at) AS last_seen,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM both_inputs
WHERE repo_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY repo_id
