WITH RECURSIVE claims AS (
    SELECT
        TRY_CAST(regexp_extract(try(payload['forkee'] -> '$.id'), '^-?\d+$') AS BIGINT) AS fork_id,
        repo.id AS parent_id
    FROM lake_events
    WHERE type = 'ForkEvent'
), forks AS (
    SELECT fork_id AS repo_id, min(parent_id) AS parent_id
    FROM claims
    WHERE fork_id <> parent_id
    GROUP BY fork_id
), descent AS (
    SELECT repo_id, parent_id AS root_id, 1 AS depth
    FROM forks
    WHERE parent_id NOT IN (SELECT repo_id FROM forks)
    UNION ALL
    SELECT forks.repo_id, root_id, depth + 1
    FROM descent JOIN forks ON forks.parent_id = descent.repo_id
)
SELECT repo_id, parent_id, root_id, depth FROM forks LEFT JOIN descent USING (repo_id)
