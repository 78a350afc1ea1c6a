"""Entry points for running approximate queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.sketches.active_counts import (
    estimate_active_counts_by_period,
    save_daily_sketches,
)
from forgepulse.sketches.distributions import heavy_hitters, push_size_quantiles
from forgepulse.sources.extracts import activity_history
from forgepulse.warehouse.catalog import create_scratch_database


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches to a scratch database and estimate active counts for every period."""
    table_name = f"{create_scratch_database(spark)}.daily_sketches"
    return estimate_active_counts_by_period(
        save_daily_sketches(activity_history(spark, data_dir), table_name)
    )


def approx_push_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly push size percentiles."""
    return push_size_quantiles(activity_history(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and repositories with the highest estimated event counts."""
    return heavy_hitters(activity_history(spark, data_dir))
