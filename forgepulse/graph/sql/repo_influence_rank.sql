WITH RECURSIVE links AS (
    SELECT DISTINCT 'user ' || user_name AS person, 'repo ' || repo_id AS repo, repo_id
    FROM activity_history
    WHERE user_name IS NOT NULL AND repo_id IS NOT NULL
), edges AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY sender) AS degree,
        count(DISTINCT sender) OVER () AS nodes
    FROM (
        SELECT person AS sender, repo AS receiver FROM links
        UNION ALL
        SELECT repo, person FROM links
    )
), scores AS (
    SELECT DISTINCT 0 AS step, sender AS node, 1 / nodes AS score FROM edges
    UNION ALL
    SELECT step + 1, receiver, 0.15 / nodes + 0.85 * sum(score / degree)
    FROM scores JOIN edges ON sender = node
    WHERE step < 20
    GROUP BY step, receiver, nodes
)
SELECT repo_id, count(*) AS users, score
FROM scores JOIN links ON repo = node
WHERE step = 20
GROUP BY repo_id, score
