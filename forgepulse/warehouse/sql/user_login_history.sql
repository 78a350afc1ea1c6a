WITH logins AS (
    SELECT actor.id AS actor_id, created_at, max(actor.login) AS user_name
    FROM lake_events
    WHERE actor.id IS NOT NULL AND created_at IS NOT NULL AND actor.login <> ''
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM logins
    QUALIFY user_name
        IS DISTINCT FROM lag(user_name) OVER (PARTITION BY actor_id ORDER BY created_at)
)
SELECT
    actor_id,
    CAST(row_number() OVER in_order AS INTEGER) AS version,
    user_name,
    created_at AS valid_from,
    lead(created_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY actor_id ORDER BY created_at)
