WITH shares AS (
    SELECT repo_id, user_name, sum(count_commits) AS made
    FROM activity_history
    WHERE repo_id IS NOT NULL AND user_name IS NOT NULL AND count_commits > 0
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER leading_first AS place,
        sum(made) OVER leading_first AS so_far,
        sum(made) OVER (PARTITION BY repo_id) AS total
    FROM shares
    WINDOW leading_first AS (PARTITION BY repo_id ORDER BY made DESC, user_name)
)
SELECT
    repo_id,
    count(*) AS committers,
    CAST(sum(made) AS BIGINT) AS commits,
    arg_min(user_name, place) AS top_user,
    max(made) / sum(made) AS top_share,
    min(place) FILTER (2 * so_far >= total) AS core_committers
FROM ranked
GROUP BY repo_id
