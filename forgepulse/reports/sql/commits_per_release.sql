WITH releases AS (
    SELECT
        repo_id,
        created_at AS released_at,
        max(TRY_CAST(payload['release'] AS JSON) ->> '$.tag_name') FILTER (
            json_type(TRY_CAST(payload['release'] AS JSON), '$.tag_name') = 'VARCHAR'
        ) AS tag_name,
        lag(created_at) OVER (PARTITION BY repo_id ORDER BY created_at) AS previous_at
    FROM {{event_details}}
    WHERE type = 'ReleaseEvent' AND repo_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repo_id, created_at
)
SELECT
    releases.*,
    count(push.type) AS pushes,
    CAST(coalesce(sum(count_commits), 0) AS BIGINT) AS commits,
    count(DISTINCT actor_id) AS pushers
FROM releases
LEFT JOIN {{event_details}} push
    ON push.type = 'PushEvent' AND push.repo_id = releases.repo_id
    AND push.created_at <= released_at AND push.created_at > coalesce(previous_at, '-infinity')
GROUP BY ALL
