"""Source manifest and lake reconciliation queries over a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.calendar import days_spanned
from forgepulse.sources import manifest
from forgepulse.sources.extracts import activity_history, lake_files

SOURCE_URL = "https://files.forge.example/"


def hourly_manifest(
    spark: SparkSession, data_dir: str, base_url: str = SOURCE_URL
) -> DataFrame:
    """Return the hourly file names and URLs for the warehouse's date range."""
    history = activity_history(spark, data_dir)
    return manifest.build_manifest_for_days(
        days_spanned(history, "source_date"), base_url
    )


def missing_hours(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2015, 1, 1),
    last_day: dt.date = dt.date(2015, 5, 3),
) -> DataFrame:
    """Return the hours in a date range whose lake file is missing or empty."""
    expected = manifest.build_hourly_manifest(spark, first_day, last_day, SOURCE_URL)
    return manifest.missing_hours(expected, lake_files(spark, data_dir))


def stray_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leftover and misplaced lake files, flagging those that could fill a missing hour."""
    return manifest.stray_files(lake_files(spark, data_dir))
