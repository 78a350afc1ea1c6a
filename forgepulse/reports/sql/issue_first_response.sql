WITH issue_events AS (
    SELECT repo_id, issue_number AS number, actor_id, created_at, type, action
    FROM {{event_details}}
    WHERE repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL
        AND issue_number IS NOT NULL
), issues AS (
    SELECT repo_id, number, actor_id AS author_id, created_at AS opened_at
    FROM issue_events
    WHERE type = 'IssuesEvent' AND action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at, actor_id) = 1
)
SELECT
    issues.*,
    min(reply.created_at) AS responded_at,
    date_sub('second', opened_at, responded_at) AS wait_seconds
FROM issues
LEFT JOIN issue_events reply
    ON reply.type = 'IssueCommentEvent'
    AND reply.repo_id = issues.repo_id AND reply.number = issues.number
    AND reply.actor_id <> author_id AND reply.created_at >= opened_at
GROUP BY 1, 2, 3, 4
