WITH since_opening AS (
    SELECT repo_id, pull_number AS number, created_at, action, pull_request -> '$.merged' AS merged
    FROM {{event_details}}
    WHERE type = 'PullRequestEvent' AND repo_id IS NOT NULL AND pull_number IS NOT NULL
    QUALIFY created_at
        >= min(created_at) FILTER (action = 'opened') OVER (PARTITION BY repo_id, pull_number)
), requests AS (
    SELECT
        repo_id,
        number,
        min(created_at) AS opened_at,
        min(created_at) FILTER (action = 'closed' AND CAST(merged AS VARCHAR) = 'true')
            AS merged_at,
        max(created_at) FILTER (action = 'closed') AS closed_at,
        max(created_at) FILTER (action = 'reopened') AS reopened_at
    FROM since_opening
    GROUP BY ALL
)
SELECT
    repo_id,
    number,
    opened_at,
    CASE WHEN merged_at IS NOT NULL THEN 'merged'
        WHEN closed_at IS NULL OR reopened_at > closed_at THEN 'open' ELSE 'closed' END AS state,
    CASE state WHEN 'merged' THEN merged_at WHEN 'closed' THEN closed_at END AS ended_at,
    date_sub('second', opened_at, ended_at) AS cycle_seconds
FROM requests
