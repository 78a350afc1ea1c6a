WITH members AS (
    SELECT user_name, repo_id, count(*) OVER (PARTITION BY repo_id) AS team
    FROM activity_history
    WHERE type IN ('PushEvent', 'PullRequestEvent')
        AND user_name IS NOT NULL AND repo_id IS NOT NULL
    GROUP BY user_name, repo_id
    QUALIFY team >= 3
)
SELECT
    a.repo_id,
    b.repo_id AS other_repo_id,
    count(*) AS shared_users,
    count(*) / (a.team + b.team - count(*)) AS similarity
FROM members a JOIN members b ON a.user_name = b.user_name AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.team, b.team
HAVING similarity >= 0.5
