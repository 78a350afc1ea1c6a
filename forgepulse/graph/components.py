"""Connected components of repositories linked by shared contributors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.links import explode_both_directions, human_contributions
from forgepulse.operators.skew import lookup_join
from forgepulse.storage import materialize, release_snapshots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component `label` for each `node` in a (`node`, `neighbour`) edge list.

    Self-loops are ignored. Two nodes share a label, the ID of one node in their component, if and
    only if a path connects them. Each iteration contracts every node into the member of its
    neighbourhood with the lowest hash, reseeded each time. The graph shrinks by a constant factor
    on average regardless of its shape, so even long chains take a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges = _simplify_edges(edges)
    while endpoint_count := 2 * edges.count():
        mapping = materialize(_merge_targets(edges, step=len(contractions)))
        contractions.append((mapping, endpoint_count))
        contracted = edges
        for endpoint in ("node", "neighbour"):
            contracted = relabel(contracted, endpoint, mapping, endpoint_count)
        previous = edges
        edges = _simplify_edges(contracted)
        release_snapshots(previous)

    labels = edges.toDF("node", "label")
    max_label_rows = 0
    for mapping, endpoint_count in reversed(contractions):
        labels = relabel(mapping, "label", labels, max_label_rows)
        max_label_rows = endpoint_count
    labels = materialize(labels)
    release_snapshots(edges, *(mapping for mapping, _ in contractions))
    return labels


def relabel(
    df: DataFrame, column: str, labels: DataFrame, max_label_rows: int
) -> DataFrame:
    """Replace each node in `column` with its label, leaving unmatched nodes unchanged.

    `max_label_rows` is an upper bound on the row count of `labels`.
    """
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined = lookup_join(df, mapping, [column], "left", max_label_rows)
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def collaboration_components(activity: DataFrame) -> DataFrame:
    """Return each repository's component ID (the minimum `repo_id`) and component size.

    Each user's repositories are linked to the one with the lowest ID. This gives the same
    components as linking every pair, with only one edge per user-repository link.
    """
    links = human_contributions(activity)
    link_count = links.count()
    home_repos = materialize(
        links.groupBy("user_name").agg(F.min("repo_id").alias("home"))
    )
    edges = materialize(
        lookup_join(links, home_repos, ["user_name"], at_most=link_count).drop(
            "user_name"
        )
    )
    labels = connected_components(edges.toDF("node", "neighbour"))

    # Count each user only at their home (lowest-ID) repository to avoid double counting.
    is_home_repo = F.col("repo_id") == F.col("home")
    repos = edges.groupBy("repo_id").agg(F.count_if(is_home_repo).alias("users"))
    repos = materialize(
        relabel(
            repos.withColumn("label", F.col("repo_id")), "label", labels, link_count
        )
    )
    components = repos.groupBy("label").agg(
        F.min("repo_id").alias("component_id"),
        F.count("*").alias("component_repos"),
        F.sum("users").alias("component_users"),
    )
    return lookup_join(
        repos.drop("users"), components, ["label"], at_most=link_count
    ).drop("label")


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Return the `label` that each node merges into in this iteration.

    On even steps a leaf always merges into its neighbour, which collapses a hub in one iteration.
    """

    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(step), node_col)

    nodes = (
        edges.select(explode_both_directions("node", "neighbour"))
        .groupBy("node")
        .agg(
            F.min_by("neighbour", priority("neighbour")).alias("best"),
            F.count("*").alias("ties"),
        )
    )
    min_degree = 1 if step % 2 else 2
    keeps_own_label = (priority("node") < priority("best")) & (
        F.col("ties") >= min_degree
    )
    label = F.when(keeps_own_label, F.col("node")).otherwise(F.col("best"))
    return nodes.select("node", label.alias("label"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("node", "neighbour")
    ordered = edges.select(F.least(*endpoints), F.greatest(*endpoints)).toDF(*endpoints)
    return materialize(ordered.where(F.col("node") != F.col("neighbour")).distinct())
