SELECT
    id,
    type,
    payload['action'] AS action,
    payload['ref'] AS ref,
    payload['size'] AS size,
    payload['commits'] AS commits
FROM lake_events
