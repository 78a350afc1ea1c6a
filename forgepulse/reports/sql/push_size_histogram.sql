WITH buckets AS (
    SELECT
        org_exists,
        CASE WHEN count_commits < 1 THEN 0
            ELSE CAST(pow(2, length(bin(count_commits)) - 1) AS BIGINT) END AS bucket,
        count(*) AS pushes,
        CAST(sum(count_commits) AS BIGINT) AS commits
    FROM activity_history
    WHERE type = 'PushEvent'
    GROUP BY ALL
)
SELECT
    *,
    sum(pushes) OVER (PARTITION BY org_exists ORDER BY bucket)
        / sum(pushes) OVER (PARTITION BY org_exists) AS cumulative_share
FROM buckets
