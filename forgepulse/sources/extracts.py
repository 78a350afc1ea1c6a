"""Readers for a data directory containing one Parquet extract per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text of the hourly files, one row per line."""
    return spark.read.schema(schemas.EVENT_LINES).parquet(
        extract_path(data_dir, "event_lines")
    )


def lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read nested events that are in the lake but not yet loaded into the warehouse."""
    return spark.read.schema(schemas.LAKE_EVENTS).parquet(
        extract_path(data_dir, "lake_events")
    )


def lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object store's file listing for the lake."""
    return spark.read.schema(schemas.LAKE_FILES).parquet(
        extract_path(data_dir, "lake_files")
    )


def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously loaded activity rows, each with its `source_date`."""
    path = extract_path(data_dir, "activity_history")
    return spark.read.schema(schemas.ACTIVITY_HISTORY).parquet(path)
