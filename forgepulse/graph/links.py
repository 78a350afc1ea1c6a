"""Helpers for building and joining the links (edges) of the user-repository graph."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import is_bot
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.skew import (
    HotKeys,
    estimate_partitions,
    scale_shuffle_partitions,
)
from forgepulse.schemas import CONTRIBUTION_TYPES
from forgepulse.storage import cached, materialize

# Approximate number of a join key's repositories in each tile of a tiled join.
TILE_ROWS = 256

# Joins a DataFrame with one row per user or per repository to its links, giving one row per link.
FollowLinks = Callable[[DataFrame], DataFrame]


def user_repo_links(activity: DataFrame, *event_types: str) -> DataFrame:
    """Return distinct (`user_name`, `repo_id`) pairs, optionally filtered by event type."""
    events = (
        activity.where(F.col("type").isin(*event_types)) if event_types else activity
    )
    endpoints = ("user_name", "repo_id")
    return materialize(
        filter_not_null(events, *endpoints).select(*endpoints).distinct()
    )


def human_contributions(activity: DataFrame) -> DataFrame:
    """Return push and pull request links, excluding bots, which would connect the whole graph."""
    return user_repo_links(
        activity.where(~is_bot(F.col("user_name"))), *CONTRIBUTION_TYPES
    )


def degrees(
    links: DataFrame, end: str, output_col: str, at_least: int = 1
) -> DataFrame:
    """Count the links per node in `end` as `output_col`, dropping degrees below `at_least`."""
    return (
        links.groupBy(end)
        .agg(F.count("*").alias(output_col))
        .where(F.col(output_col) >= at_least)
    )


@contextmanager
def links_from(links: DataFrame, end: str) -> Iterator[FollowLinks]:
    """Prepare materialized links for repeated joins on `end` and yield the join function.

    Links are salted, partitioned, sorted and cached once, so each join shuffles only the nodes.
    Neither side is broadcast, because it would be collected again for every join.
    """
    hot_keys = HotKeys(links, [end])
    num_partitions = estimate_partitions(links.sparkSession, links.count())
    salted_links = hot_keys.scatter(links).repartition(
        num_partitions, *hot_keys.salted_keys
    )
    with cached(
        salted_links.sortWithinPartitions(*hot_keys.salted_keys)
    ) as cached_links:
        yield lambda nodes: cached_links.join(
            hot_keys.replicate(nodes).hint("merge"), hot_keys.salted_keys
        )


def explode_both_directions(src_col: str, dst_col: str) -> Column:
    """Emit each edge in both directions, using one scan where a union would need two."""
    swapped = F.struct(F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col))
    return F.inline(F.array(F.struct(src_col, dst_col), swapped))


def tiled_join(
    a: DataFrame,
    b: DataFrame,
    join_key: str,
    size_col: str,
    tile_rows: int,
    tiled_rows: int = 0,
) -> DataFrame:
    """Join `a` and `b`, aliased by those names, on a skewed many-to-many key.

    `size_col` holds an upper bound on each key's row count in `b`. Those rows are hashed by
    `repo_id` into tiles that go to different tasks. The partition count is explicit because Spark
    would otherwise size tasks by their small input. It scales with `tiled_rows`, the total row
    count across all tiles, if known.
    """
    num_tiles = F.ceil(F.col(size_col) / tile_rows)
    a = a.withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    b = b.withColumn("tile", F.pmod(F.xxhash64("repo_id"), num_tiles))
    num_partitions = scale_shuffle_partitions(a.sparkSession, tiled_rows)
    a, b = (df.repartition(num_partitions, join_key, "tile") for df in (a, b))
    return a.alias("a").join(b.alias("b").hint("merge"), [join_key, "tile"])
