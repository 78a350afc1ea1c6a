"""Approximate distinct user and repository counts for any period, from daily HyperLogLog sketches.

Exact distinct counts are not additive across days, but sketches can be merged.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import utc_date
from forgepulse.operators import measures
from forgepulse.operators.rows import filter_not_null
from forgepulse.storage import materialize
from forgepulse.warehouse.activity import filter_to_affected_dates
from forgepulse.warehouse.catalog import is_built, save_table
from forgepulse.warehouse.table import Table

# 2^14 registers take 16 KiB and give a standard error of 0.8%.
REGISTER_BITS = 14


def daily_sketches(activity: DataFrame) -> DataFrame:
    """Compute the exact event count and the user and repository sketches for each UTC day."""

    def build_sketch(column: str) -> Column:
        # Hash values first: sketches ignore the empty string, which is a valid name.
        hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed_value, REGISTER_BITS)

    sketches = [
        build_sketch("user_name").alias("users"),
        build_sketch("repo_id").alias("repos"),
    ]
    return (
        filter_not_null(activity, "created_at")
        .groupBy(utc_date("created_at").alias("day"))
        .agg(measures.events(), *sketches)
        .withColumn("month", F.trunc("day", "month"))
    )


def save_daily_sketches(activity: DataFrame, table_name: str) -> DataFrame:
    """Overwrite the table with sketches for all days and return its contents."""
    return save_table(daily_sketches(activity), table_name, ["month"])


def refresh_daily_sketches(
    activity: DataFrame, table_name: str, source_date: dt.date
) -> None:
    """Upsert sketches for days affected by loading `source_date`, or build all on the first run."""
    if not is_built(activity.sparkSession, table_name):
        save_daily_sketches(activity, table_name)
        return
    updated_sketches = materialize(
        daily_sketches(filter_to_affected_dates(activity, source_date))
    )
    Table.for_rows(updated_sketches, table_name, "month").upsert(
        updated_sketches, ["day"]
    )


def estimate_active_counts(sketches: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Sum events and estimate distinct users and repositories, overall or by `group_keys`."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(column)).alias(column)
        for column in ("users", "repos")
    )
    return sketches.groupBy(*group_keys).agg(*measures.sums("events"), *estimates)


def estimate_active_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into daily, weekly, monthly and all-time estimates."""
    period_starts = F.create_map(
        F.lit("day"),
        F.col("day"),
        F.lit("week"),
        F.trunc("day", "week"),
        F.lit("month"),
        F.trunc("day", "month"),
        F.lit("all"),
        F.lit(None),
    )
    period_sketches = sketches.select(
        "*", F.explode(period_starts).alias("grain", "period_start")
    )
    return estimate_active_counts(period_sketches, "grain", "period_start")
