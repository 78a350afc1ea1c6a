"""A summary table by event date and type, refreshed incrementally after each load."""

import datetime as dt

from pyspark.sql import DataFrame

from forgepulse.operators.measures import summarise
from forgepulse.operators.skew import small_tasks
from forgepulse.warehouse.activity import filter_to_affected_dates
from forgepulse.warehouse.catalog import is_built, save_table
from forgepulse.warehouse.table import Table

SUMMARY_KEYS = ("event_date", "type")


def build_daily_summary(activity: DataFrame, name: str) -> DataFrame:
    """Build the summary table from all activity rows, replacing any previous version."""
    with small_tasks(activity):
        return save_table(summarise(activity, *SUMMARY_KEYS), name, ["event_date"])


def refresh_daily_summary(
    activity: DataFrame, name: str, source_date: dt.date
) -> DataFrame:
    """Recompute every event date affected by a newly loaded source date, regardless of age.

    Distinct counts are not additive, so these dates are recomputed from their activity table
    partitions. This also makes the refresh idempotent. Falls back to a full build if the summary
    does not exist yet.
    """
    if not is_built(activity.sparkSession, name):
        return build_daily_summary(activity, name)
    affected = filter_to_affected_dates(activity, source_date)
    recomputed = summarise(affected, *SUMMARY_KEYS)
    summary = Table.for_rows(recomputed, name, "event_date")
    with small_tasks(affected):
        summary.replace_partitions(recomputed)
    return summary.read().select(*recomputed.columns)
