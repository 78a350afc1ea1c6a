"""Approximate quantiles and heavy hitters, in a single pass that shuffles sketches rather than rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import utc_week
from forgepulse.operators import measures
from forgepulse.operators.rows import filter_not_null
from forgepulse.schemas import PUSH

# A frequent-items sketch tracking m values has a maximum count error of this factor * rows / m.
FREQUENT_ITEMS_ERROR = 3.5
# Partial sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def push_size_quantiles(
    activity: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate weekly push size percentiles. Each is an observed size, accurate to `rank_error`."""
    quantiles = F.percentile_approx(
        "count_commits",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    size_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    return (
        filter_not_null(activity, "created_at")
        .where(F.col("type") == PUSH)
        .groupBy(utc_week("created_at").alias("week"))
        .agg(F.count("*").alias("pushes"), quantiles.alias("sizes"))
        .select(
            "week",
            "pushes",
            F.explode(size_by_percentile).alias("percentile", "commits"),
        )
        .select("week", "percentile", "pushes", "commits")
    )


def heavy_hitters(activity: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return estimated counts for users and repositories with at least `min_share` of the events.

    There are no false negatives, and nothing below half of `min_share` is reported: the sketch is
    sized for an error under 25% of `min_share`, and the threshold is set at 75% of it.
    """
    max_items_tracked = F.lit(math.ceil(FREQUENT_ITEMS_ERROR / (min_share / 4)))
    top_k = F.lit(math.ceil(2 / min_share))
    dimension_values = F.create_map(
        F.lit("user"),
        F.col("user_name"),
        F.lit("repo"),
        F.col("repo_id").cast("string"),
    )
    sketches = (
        filter_not_null(
            activity.select(F.explode(dimension_values).alias("dimension", "value")),
            "value",
        )
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("dimension", "merge_group")
        .agg(
            measures.events(),
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("events").alias("all_events"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        sketches.select(
            "dimension", "all_events", F.inline(frequent_items).alias("value", "events")
        )
        .where(F.col("events") >= 0.75 * min_share * F.col("all_events"))
        .drop("all_events")
    )
