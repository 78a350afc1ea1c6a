"""Splitting candidate groups of any size into bounded tiles for pairwise comparison.

A members table has `group`, `id` and `weight`, the tile capacity that the member consumes.
Within a tile, members flagged `probe` are compared with members flagged `target`.

Near-duplicates are clustered without comparing every pair in a group. A first, linear pass merges
most members into one connected component. A second pass compares only the outliers outside that
component with the rest, which finds every edge that could still change a component.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.components import relabel
from forgepulse.operators.skew import lookup_join
from forgepulse.storage import materialize

# One in this many members of a tile is also replicated to a second tile.
TILE_OVERLAP_ODDS = 16


def exact_threshold(similarity: float) -> Fraction:
    """Convert a decimal threshold to an exact fraction, so pairs exactly at the threshold match."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(10**6)


def split_into_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Split each group into `tiles` tiles of about `capacity` weight, each compared internally.

    A few members are replicated to a second tile to link near-duplicates across tiles.
    """
    members = _with_tile_dimensions(members, tiles=F.ceil(F.sum("weight") / capacity))
    tile = F.pmod(F.xxhash64("group", "id"), "tiles")
    replicate = F.pmod(F.xxhash64("id"), F.lit(TILE_OVERLAP_ODDS)) == 0
    tile_ids = F.array_distinct(
        F.array(tile, F.when(replicate, F.floor(tile / 2)).otherwise(tile))
    )
    tiled = members.withColumn("tile", F.explode(tile_ids))
    return tiled.withColumns({"probe": F.lit(True), "target": F.lit(True)})


def flag_outliers(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of groups that still span multiple components, with their `component`.

    `is_stray` flags the outliers: members outside the most common component in their group.
    """
    members = members.withColumn("component", F.col("id"))
    members = materialize(relabel(members, "component", labels, labels.count()))
    split_groups = materialize(
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("main"),
            F.count("*").alias("components"),
        )
        .where("components > 1")
    )
    is_outlier = (F.col("component") != F.col("main")).alias("is_stray")
    return materialize(
        lookup_join(members, split_groups, ["group"]).select(
            *members.columns, is_outlier
        )
    )


def build_outlier_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that pair each outlier, as probe, with each member of its group exactly once."""
    members = _with_tile_dimensions(
        members,
        tiles=F.ceil(F.sum("weight") / capacity),
        layers=F.ceil(F.sum(F.when(F.col("is_stray"), F.col("weight"))) / capacity),
    )
    num_tiles = F.col("tiles")
    num_layers = F.col("layers")
    tile = F.col("tile")
    member_hash = F.xxhash64("group", "id")
    start = F.pmod(member_hash, num_layers) * num_tiles
    grid_column = F.pmod(member_hash, num_tiles)
    probe_tiles = F.when(
        F.col("is_stray"), F.sequence(start, start + num_tiles - 1)
    ).otherwise(F.array())
    target_tiles = F.sequence(
        grid_column, grid_column + (num_layers - 1) * num_tiles, num_tiles
    )
    return members.withColumn(
        "tile", F.explode(F.array_union(probe_tiles, target_tiles))
    ).withColumns(
        {
            "probe": F.col("is_stray") & tile.between(start, start + num_tiles - 1),
            "target": tile % num_tiles == grid_column,
        }
    )


def _with_tile_dimensions(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each member. Most groups fit in one tile and get 1 for each."""
    sizes = members.groupBy("group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    large_groups = materialize(sizes.where("tiles > 1"))
    return lookup_join(members, large_groups, ["group"], "left").fillna(
        1, list(aggregates)
    )
