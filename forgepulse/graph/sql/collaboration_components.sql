-- Every repository offers its least known label to its neighbours, until no label falls.
WITH RECURSIVE links AS (
    SELECT DISTINCT user_name, repo_id
    FROM activity_history
    WHERE type IN ('PushEvent', 'PullRequestEvent')
        AND NOT ends_with(user_name, '[bot]') AND repo_id IS NOT NULL
), labels(repo_id, component_id) USING KEY (repo_id) AS (
    SELECT DISTINCT repo_id, repo_id FROM links
    UNION ALL
    SELECT target.repo_id, min(offer.component_id)
    FROM labels offer
    JOIN links origin ON origin.repo_id = offer.repo_id
    JOIN links target ON target.user_name = origin.user_name
    JOIN recurring.labels held ON held.repo_id = target.repo_id
    WHERE offer.component_id < held.component_id
    GROUP BY target.repo_id
), sizes AS (
    SELECT
        component_id,
        count(DISTINCT repo_id) AS component_repos,
        count(DISTINCT user_name) AS component_users
    FROM labels JOIN links USING (repo_id)
    GROUP BY component_id
)
SELECT * FROM labels JOIN sizes USING (component_id)
