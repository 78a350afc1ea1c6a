WITH versions AS (
    SELECT * EXCLUDE (source_date), count(*) AS copies, min(source_date) AS arrived
    FROM activity_history
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT
    id,
    count(*) AS versions,
    CAST(sum(copies) AS BIGINT) AS copies,
    min(arrived) AS first_date,
    max(arrived) AS last_change_date,
    concat_ws(
        ',',
        if(count(DISTINCT [type]) > 1, 'type', NULL),
        if(count(DISTINCT [public]) > 1, 'public', NULL),
        if(count(DISTINCT [created_at]) > 1, 'created_at', NULL),
        if(count(DISTINCT [user_name]) > 1, 'user_name', NULL),
        if(count(DISTINCT [repo_id]) > 1, 'repo_id', NULL),
        if(count(DISTINCT [repo_name]) > 1, 'repo_name', NULL),
        if(count(DISTINCT [org_exists]) > 1, 'org_exists', NULL),
        if(count(DISTINCT [count_commits]) > 1, 'count_commits', NULL)
    ) AS differing_columns
FROM versions
GROUP BY id
HAVING count(*) > 1
