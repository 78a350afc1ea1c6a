WITH steps AS (
    SELECT repo.id AS repo_id, payload['ref'] AS branch, created_at, type
    FROM lake_events
    WHERE payload['ref_type'] = 'branch'
        AND repo_id IS NOT NULL AND branch IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    made.repo_id,
    made.branch,
    made.created_at,
    min(gone.created_at) AS deleted_at,
    date_sub('second', made.created_at, deleted_at) AS lifetime_seconds
FROM steps made
LEFT JOIN steps gone
    ON gone.type = 'DeleteEvent' AND gone.repo_id = made.repo_id AND gone.branch = made.branch
    AND gone.created_at >= made.created_at
WHERE made.type = 'CreateEvent'
GROUP BY 1, 2, 3
