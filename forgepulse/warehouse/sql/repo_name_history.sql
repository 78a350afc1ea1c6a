WITH names AS (
    SELECT repo_id, created_at, max(repo_name) AS repo_name
    FROM activity_history
    WHERE repo_id IS NOT NULL AND created_at IS NOT NULL AND repo_name <> ''
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM names
    QUALIFY repo_name
        IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at)
)
SELECT
    repo_id,
    CAST(row_number() OVER in_order AS INTEGER) AS version,
    repo_name,
    created_at AS valid_from,
    lead(created_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY repo_id ORDER BY created_at)
