"""Resolve chains of forks to their root repositories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.json_text import with_payload_path
from forgepulse.operators.flatten import events_of_type
from forgepulse.operators.skew import lookup_join
from forgepulse.schemas import FORK
from forgepulse.storage import materialize, release_snapshots


def fork_parents(events: DataFrame) -> DataFrame:
    """Return each fork's `repo_id` and `parent_id`, taking the lowest parent ID on conflict."""
    forks = with_payload_path(
        events_of_type(events, FORK), "fork_id", "forkee.id", "bigint"
    )
    return (
        forks.where(F.col("fork_id") != F.col("repo_id"))
        .groupBy("fork_id")
        .agg(F.min("repo_id"))
        .toDF("repo_id", "parent_id")
    )


def fork_lineage(events: DataFrame) -> DataFrame:
    """Return each fork's `parent_id`, `root_id` and `depth` below the root.

    Uses pointer jumping: each iteration replaces a fork's ancestor with that ancestor's ancestor,
    so a chain of n forks takes about log2(n) iterations. Every iteration resolves at least one
    fork while an unresolved chain still leads to a root. If none is resolved, the remaining forks
    lead into cycles and get a null root and depth.
    """
    forks = materialize(
        fork_parents(events).withColumns(
            {"ancestor": F.col("parent_id"), "depth": F.lit(1), "at_root": F.lit(False)}
        )
    )
    fork_count = unresolved_count = forks.count()
    while unresolved_count:
        previous = forks
        forks = materialize(_advance_to_ancestors(forks, fork_count))
        release_snapshots(previous)
        previous_count = unresolved_count
        unresolved_count = forks.where(~F.col("at_root")).count()
        if unresolved_count == previous_count:
            break
    return forks.select(
        "repo_id",
        "parent_id",
        F.when(F.col("at_root"), F.col("ancestor")).alias("root_id"),
        F.when(F.col("at_root"), F.col("depth")).alias("depth"),
    )


def _advance_to_ancestors(forks: DataFrame, fork_count: int) -> DataFrame:
    ancestors = forks.select(
        F.col("repo_id").alias("ancestor"),
        F.struct("ancestor", "depth", "at_root").alias("next"),
    )
    unresolved = lookup_join(
        forks.where(~F.col("at_root")), ancestors, ["ancestor"], "left", fork_count
    )
    advanced = unresolved.withColumns(
        {
            "ancestor": F.coalesce("next.ancestor", "ancestor"),
            "depth": F.col("depth") + F.zeroifnull("next.depth"),
            "at_root": F.col("next").isNull() | F.col("next.at_root"),
        }
    )
    # Rebalance so that the union does not double the number of files on every iteration.
    return forks.where("at_root").unionByName(advanced.drop("next")).hint("rebalance")
