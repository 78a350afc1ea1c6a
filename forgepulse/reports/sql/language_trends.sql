WITH weekly AS (
    SELECT
        CAST(date_trunc('week', created_at) AS DATE) AS week,
        pull_request ->> '$.base.repo.language' AS language,
        count(DISTINCT (repo_id, pull_number)) AS pull_requests,
        count(DISTINCT actor_id) AS authors
    FROM {{event_details}}
    WHERE type = 'PullRequestEvent' AND action = 'opened' AND repo_id IS NOT NULL
        AND created_at IS NOT NULL AND pull_number IS NOT NULL
        AND json_type(pull_request, '$.base.repo.language') = 'VARCHAR'
    GROUP BY ALL
)
SELECT
    *,
    pull_requests / sum(pull_requests) OVER (PARTITION BY week) AS share,
    CAST(rank() OVER (PARTITION BY week ORDER BY pull_requests DESC) AS INTEGER) AS rank
FROM weekly
