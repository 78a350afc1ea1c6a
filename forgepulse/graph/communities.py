"""Detect communities of repositories that share far more contributors than expected by chance.

The objective is bipartite modularity (Barber, "Modularity and community detection in bipartite
networks", 2007): the fraction of edges within communities, minus the fraction expected if edges
were assigned at random. Unlike a plain majority vote it penalises size, so a hub does not pull
the whole graph into one community.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.components import relabel
from forgepulse.graph.links import (
    FollowLinks,
    explode_both_directions,
    degrees,
    human_contributions,
    links_from,
)
from forgepulse.operators import measures
from forgepulse.operators.rows import top_k
from forgepulse.operators.skew import lookup_join
from forgepulse.session import session_settings
from forgepulse.storage import materialize, release_snapshots

# Modularity gains at or below this threshold are treated as rounding error.
MIN_MODULARITY_GAIN = 1e-12
# Millions of nodes compress so well that Spark would collect and broadcast them every iteration.
NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def repo_communities(activity: DataFrame, max_sweeps: int = 200) -> DataFrame:
    """Return each repository's community, identified by its minimum `repo_id`, and its size.

    `member_share` is the fraction of the repository's contributors who belong to its community.
    Each iteration merges communities where that increases modularity, then reassigns all users
    and then all repositories to their best community. Iteration stops when modularity no longer
    improves; the job fails rather than return a result that has not converged in `max_sweeps`.
    """
    contributions = human_contributions(activity)
    # The edge count is also an upper bound on the number of users, repositories or communities.
    edges, size = contributions, contributions.count()
    for join_key in ("user_name", "repo_id"):
        edges = lookup_join(
            edges,
            degrees(contributions, join_key, f"{join_key}_degree"),
            [join_key],
            at_most=size,
        )
    edges = materialize(edges)

    repos = degrees(contributions, "repo_id", "degree").withColumn(
        "community", F.col("repo_id")
    )
    score = 0.0
    with (
        session_settings(activity.sparkSession, NO_AUTO_BROADCAST_CONF),
        links_from(edges, "repo_id") as join_repo_edges,
        links_from(edges, "user_name") as join_user_edges,
    ):
        for _ in range(max_sweeps):
            users = _select_best_communities(
                _options("user_name", join_repo_edges, repos, size), "user_name"
            )
            candidates = materialize(_options("repo_id", join_user_edges, users, size))
            updated_repos = _select_best_communities(candidates, "repo_id")
            previous_score, score = (
                score,
                updated_repos.agg(F.zeroifnull(F.sum("surplus"))).first()[0],
            )
            if score - previous_score <= MIN_MODULARITY_GAIN * size:
                return _with_community_stats(users, updated_repos, size)
            release_snapshots(repos)
            repos = _merge_communities(users, updated_repos, candidates, size)
            release_snapshots(users, candidates, updated_repos)
    raise RuntimeError(f"the communities were still changing after {max_sweeps} sweeps")


def _options(
    side: str, join_edges: FollowLinks, neighbours: DataFrame, size: int
) -> DataFrame:
    """Score each node's adjacent communities: edge count (`inside`), excess over chance (`surplus`).

    Scores depend only on the opposite side, so a whole side can update at once without oscillating.
    """
    volumes = neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
    members = neighbours.drop("degree", "inside", "surplus")
    return (
        join_edges(lookup_join(members, volumes, ["community"], at_most=size))
        .groupBy(side, F.col(f"{side}_degree").alias("degree"), "community", "volume")
        .agg(F.count("*").alias("inside"))
        .withColumn(
            "surplus", F.col("inside") - F.col("degree") * (F.col("volume") / size)
        )
        .drop("volume")
    )


def _select_best_communities(candidates: DataFrame, side: str) -> DataFrame:
    return materialize(
        top_k(candidates, 1, [side], [F.desc("surplus"), "community"]).drop("rank")
    )


def _merge_communities(
    users: DataFrame, repos: DataFrame, repo_candidates: DataFrame, size: int
) -> DataFrame:
    """Relabel repositories, merging each community into its best neighbour if modularity improves.

    Single-node moves cannot do this, since no member of a dense group gains by leaving alone. Only
    the smaller community merges into the larger, and never into one that is itself a merge source.
    """
    assignments = repos.select("repo_id", F.col("community").alias("partner"))
    community_edges = materialize(
        lookup_join(repo_candidates, assignments, ["repo_id"], at_most=size)
        .where(F.col("community") != F.col("partner"))
        .select(explode_both_directions("community", "partner"), "inside")
        .groupBy("community", "partner")
        .agg(F.sum("inside").alias("between"))
    )
    volumes = (
        users.select(
            "community", F.col("degree").alias("users"), F.lit(0).alias("repos")
        )
        .union(repos.select("community", F.lit(0), "degree"))
        .groupBy("community")
        .agg(F.struct(*measures.sums("repos", "users")))
    )
    for join_key, alias in (("community", "own"), ("partner", "other")):
        community_edges = lookup_join(
            community_edges, volumes.toDF(join_key, alias), [join_key], "left", size
        )

    own, other = F.col("own"), F.col("other")
    expected_edges = own.users * (other.repos / size) + other.users * (own.repos / size)
    gains = community_edges.withColumn("gain", F.col("between") - expected_edges).where(
        F.col("gain") > 0
    )
    proposed_merges = materialize(
        top_k(gains, 1, ["community"], [F.desc("gain"), "partner"])
        .where(F.array(own.repos, "community") < F.array(other.repos, "partner"))
        .select(F.col("community").alias("node"), F.col("partner").alias("label"))
    )
    merge_sources = proposed_merges.select(F.col("node").alias("label"))
    accepted_merges = lookup_join(
        proposed_merges, merge_sources, ["label"], "anti", size
    )
    merged = materialize(relabel(repos, "community", accepted_merges, size))
    release_snapshots(community_edges, proposed_merges)
    return merged


def _with_community_stats(users: DataFrame, repos: DataFrame, size: int) -> DataFrame:
    members = repos.unionByName(users, allowMissingColumns=True)
    communities = members.groupBy("community").agg(
        F.min("repo_id").alias("community_id"),
        F.count("repo_id").alias("community_repos"),
        F.count("user_name").alias("community_users"),
    )
    member_share = (F.col("inside") / F.col("degree")).alias("member_share")
    return lookup_join(repos, communities, ["community"], at_most=size).select(
        "repo_id", "community_id", "community_repos", "community_users", member_share
    )
