"""Queries that flatten the events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators import flatten
from forgepulse.sources.extracts import lake_events


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an activity row, with its `source_date`, for each lake event waiting to be loaded."""
    return flatten.flatten_events(lake_events(spark, data_dir), "source_date")
