"""Aggregate expressions shared by activity summaries, aliased to their standard column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURE_NAMES = ("events", "commits", "users", "repos", "org_events")


def events() -> Column:
    return F.count("*").alias("events")


def commits() -> Column:
    return F.sum("count_commits").alias("commits")


def users() -> Column:
    return F.count_distinct("user_name").alias("users")


def repos() -> Column:
    """Count distinct repositories by id, since names change and different owners reuse them."""
    return F.count_distinct("repo_id").alias("repos")


def org_events() -> Column:
    return F.count_if("org_exists").alias("org_events")


def type_share(*event_types: str) -> Column:
    """Return the fraction of rows with one of `event_types`. The total includes null types."""
    return F.count_if(F.col("type").isin(*event_types)) / F.count("*")


def sums(*names: str) -> list[Column]:
    """Sum partially aggregated measures, keeping their column names."""
    return [F.sum(name).alias(name) for name in names]


def summarise(activity: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute all five measures per group.

    Spark shuffles distinct counts on both group and value, so large groups span many partitions.
    """
    return activity.groupBy(*keys).agg(
        events(), commits(), users(), repos(), org_events()
    )
