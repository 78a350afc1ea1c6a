"""PageRank on the bipartite graph of users and repositories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.links import degrees, links_from, user_repo_links
from forgepulse.storage import materialize, release_snapshots

# The side of the graph to score, indexed by the parity of the number of remaining iterations.
NODE_COLUMNS = ("repo_id", "user_name")
CHECKPOINT_INTERVAL = 5


def repo_influence_rank(
    activity: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each repository's `users` count and PageRank `score` after `steps` iterations.

    Updates are synchronous: repository scores depend only on the previous iteration's user scores,
    and vice versa. Each iteration therefore computes just one side, alternating between them,
    which is half the work of updating both.
    """
    links = user_repo_links(activity)
    node_degrees = [degrees(links, node_col, "edges") for node_col in NODE_COLUMNS]
    uniform_score = 1 / max(sum(df.count() for df in node_degrees), 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") / F.col("edges")
    )

    scores = snapshot = node_degrees[steps % 2].withColumn(
        "score", F.lit(uniform_score)
    )
    with links_from(links, "repo_id") as from_repos, links_from(
        links, "user_name"
    ) as from_users:
        for steps_left in reversed(range(steps)):
            target_col = NODE_COLUMNS[steps_left % 2]
            follow_links = from_users if target_col == "repo_id" else from_repos
            contributions = follow_links(scores).groupBy(target_col)
            scores = contributions.agg(
                F.count("*").alias("edges"), new_score.alias("score")
            )
            if steps_left % CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
                release_snapshots(snapshot)
                snapshot = scores
    return scores.withColumnRenamed("edges", "users")
