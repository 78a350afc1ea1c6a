"""Entry points that run the quality checks, audits and profiles on a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions.times import midnight
from forgepulse.operators.flatten import flatten_lines
from forgepulse.quality import audits, checks, profiles
from forgepulse.quality.quarantine import load_with_quarantine
from forgepulse.sources.extracts import activity_history, event_lines, lake_events
from forgepulse.warehouse.activity import get_or_create_activity_table
from forgepulse.warehouse.catalog import create_scratch_database


def check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the activity table's not-null and uniqueness checks."""
    return checks.check_activity(activity_history(spark, data_dir))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = midnight(dt.date(2015, 4, 6)),
) -> DataFrame:
    """Check the freshness of the activity table and each event type at `as_of`."""
    history_df = activity_history(spark, data_dir)
    return checks.source_freshness(history_df, "created_at", as_of, per="type")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines into a scratch database and return the quarantined lines."""
    database = create_scratch_database(spark)
    table = get_or_create_activity_table(spark, f"{database}.activity")
    return load_with_quarantine(
        event_lines(spark, data_dir), table, f"{database}.quarantine"
    )


def reconcile_lake_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw lines with the activity table by source date."""
    lake_df = flatten_lines(event_lines(spark, data_dir), "source_date")
    return audits.reconcile(lake_df, activity_history(spark, data_dir))


def repeated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source date for duplicate loads and redelivered events."""
    return audits.repeated_load_audit(activity_history(spark, data_dir))


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event ids stored with conflicting values."""
    return audits.conflicting_event_ids(activity_history(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days events take to reach the warehouse."""
    return audits.late_arrival_report(activity_history(spark, data_dir))


def hourly_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2015, 1, 5),
    last_day: dt.date = dt.date(2015, 4, 5),
) -> DataFrame:
    """Return hourly event volumes for a date range, with anomalies flagged."""
    return audits.hourly_volume_anomalies(
        activity_history(spark, data_dir), first_day, last_day
    )


def raw_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields and their JSON types in the raw lines."""
    return profiles.raw_field_drift(event_lines(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys of each event type."""
    return profiles.payload_key_profile(lake_events(spark, data_dir))
