WITH changes AS (
    SELECT
        repo_id,
        issue_number AS number,
        created_at,
        CAST(created_at AS DATE) AS day,
        action = 'closed' AS closes
    FROM {{event_details}}
    WHERE type = 'IssuesEvent' AND action IN ('opened', 'reopened', 'closed')
        AND repo_id IS NOT NULL AND created_at IS NOT NULL AND issue_number IS NOT NULL
), days AS (
    SELECT
        repo_id,
        day,
        count(DISTINCT number) FILTER (NOT closes) AS opened,
        count(DISTINCT number) FILTER (closes) AS closed
    FROM changes
    GROUP BY ALL
), states AS (
    SELECT days.*, number, last(closes ORDER BY created_at, closes) AS is_closed
    FROM days JOIN changes ON changes.repo_id = days.repo_id AND changes.day <= days.day
    GROUP BY ALL
)
SELECT repo_id, day, opened, closed, count(*) FILTER (NOT is_closed) AS open_issues
FROM states
GROUP BY ALL
