"""Warehouse jobs run on a data directory. Each writes to a scratch database and reads it back."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import measures
from forgepulse.operators.flatten import flatten_events, flatten_lines, parse_events
from forgepulse.sources.extracts import activity_history, event_lines, lake_events
from forgepulse.sources.lake import ARRIVAL_ORDER
from forgepulse.storage import create_scratch_folder
from forgepulse.warehouse import (
    activity,
    daily_summary,
    dimensions,
    merging,
    renames,
    widening,
)
from forgepulse.warehouse.catalog import create_scratch_database


def repartition_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity history with event dates, repartitioned as it is for a load."""
    return activity.repartition_by_time(activity_history(spark, data_dir))


def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by source and event date, and return partition statistics."""
    table_name = f"{create_scratch_database(spark)}.activity"
    table = activity.append_activity(activity_history(spark, data_dir), table_name)
    return (
        table.read()
        .groupBy(*activity.TIME_PARTITIONS)
        .agg(
            measures.events(),
            measures.commits(),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def export_activity(
    spark: SparkSession, data_dir: str, second_export: dt.date = dt.date(2015, 3, 1)
) -> DataFrame:
    """Append the history to an external Parquet destination in two batches and read it back."""
    destination = (
        "parquet",
        str(create_scratch_folder(spark, "export")),
        {"compression": "zstd"},
    )
    is_first_batch = F.col("source_date") < second_export
    for batch_filter in (is_first_batch, ~is_first_batch):
        activity.export_activity(
            activity_history(spark, data_dir).where(batch_filter), *destination
        )
    return activity.read_export(spark, *destination)


def widen_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical and pending events, then backfill new columns from available raw events."""
    history_df = activity_history(spark, data_dir)
    pending_df = lake_events(spark, data_dir)
    combined_df = history_df.unionByName(flatten_events(pending_df, "source_date"))
    table = activity.append_activity(
        combined_df, f"{create_scratch_database(spark)}.activity"
    )
    parsed_df = parse_events(event_lines(spark, data_dir)).select(*pending_df.columns)
    widening.widen_activity_table(table, pending_df.union(parsed_df))
    return table.read().select(*history_df.columns, *widening.ADDED_COLUMNS)


def merge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw event lines into the activity table by event id and return the table."""
    database = create_scratch_database(spark)
    table = activity.append_activity(
        activity_history(spark, data_dir), f"{database}.activity"
    )
    incoming_df = flatten_lines(event_lines(spark, data_dir), *ARRIVAL_ORDER)
    merging.merge_activity(table, incoming_df, ARRIVAL_ORDER, f"{database}.rejected")
    return table.read().drop("event_date")


def deduplicate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the activity history by event id."""
    database = create_scratch_database(spark)
    return merging.deduplicate_activity(
        activity_history(spark, data_dir),
        f"{database}.repaired",
        f"{database}.without_id",
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, first_refresh: dt.date = dt.date(2015, 4, 3)
) -> DataFrame:
    """Build the daily summary, then refresh it for each source date from `first_refresh` onward.

    Each refresh sees the partitioned table as of that date's load and reads only the affected
    event dates. The last refresh runs twice to simulate a retry.
    """
    database = create_scratch_database(spark)
    source_date_col = F.col("source_date")
    table = activity.append_activity(
        activity_history(spark, data_dir), f"{database}.activity"
    )
    summary_table = f"{database}.daily_summary"
    history_df = table.read()
    summary_df = daily_summary.build_daily_summary(
        history_df.where(source_date_col < first_refresh), summary_table
    )
    refresh_dates_df = (
        history_df.where(source_date_col >= first_refresh)
        .select(source_date_col)
        .distinct()
    )
    refresh_dates = sorted(row.source_date for row in refresh_dates_df.collect())
    for date in refresh_dates + refresh_dates[-1:]:
        summary_df = daily_summary.refresh_daily_summary(
            history_df.where(source_date_col <= date), summary_table, date
        )
    return summary_df


def upsert_repo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository dimension from the history, then upsert the pending events."""
    table_name = f"{create_scratch_database(spark)}.repos"
    dimensions.upsert_repo_dimension(activity_history(spark, data_dir), table_name)
    return dimensions.upsert_repo_dimension(
        flatten_events(lake_events(spark, data_dir)), table_name
    )


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each repository."""
    return renames.repo_name_history(activity_history(spark, data_dir))


def user_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login name history of each account."""
    return renames.user_login_history(lake_events(spark, data_dir))


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, with one row per user."""
    return dimensions.user_dimension(activity_history(spark, data_dir))
