SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM activity_history
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY source_date, created_at, type, user_name, repo_id, repo_name, public, org_exists,
        count_commits
) = 1
