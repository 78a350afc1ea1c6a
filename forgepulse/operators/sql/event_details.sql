-- Each nested event with the values that several statements take from its payload.
SELECT
    *,
    repo.id AS repo_id,
    actor.id AS actor_id,
    payload['action'] AS action,
    coalesce(TRY_CAST(regexp_extract(payload['size'], '^\d+$') AS BIGINT), 0) AS count_commits,
    TRY_CAST(regexp_extract(payload['number'], '^-?\d+$') AS BIGINT) AS pull_number,
    TRY_CAST(regexp_extract(try(payload['issue'] -> '$.number'), '^-?\d+$') AS BIGINT)
        AS issue_number,
    TRY_CAST(payload['pull_request'] AS JSON) AS pull_request
FROM lake_events
