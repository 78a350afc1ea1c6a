WITH pushes AS (
    SELECT *, json_extract(TRY_CAST(payload['commits'] AS JSON), '$[*]') AS entries
    FROM lake_events
    WHERE type = 'PushEvent'
), listed AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM pushes
)
SELECT
    id AS event_id,
    repo.id AS repo_id,
    actor.login AS pusher,
    created_at AS pushed_at,
    regexp_replace(payload['ref'], '^refs/heads/', '') AS branch,
    CAST(place AS INTEGER) AS position,
    entry ->> '$.sha' AS sha,
    entry ->> '$.author.email' AS author_email,
    entry ->> '$.message' AS message,
    CASE WHEN json_type(entry, '$.distinct') = 'BOOLEAN' THEN (entry ->> '$.distinct') = 'true' END
        AS is_distinct
FROM listed
