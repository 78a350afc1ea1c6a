"""End-to-end pipelines from hourly source files to tested report tables.

A day with a missing, empty or corrupt hourly file is blocked, because partial data would look like
low activity in every report. Models reference the activity table as `{activity}`.
"""

import datetime as dt
import itertools
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.times import at_hour, midnight
from forgepulse.operators import measures
from forgepulse.operators.rows import create_literal_table
from forgepulse.plans import loads
from forgepulse.plans.models import Model, build_models, load_bundled_models
from forgepulse.quality.checks import ERROR_AFTER, freshness_status
from forgepulse.sources.file_tasks import RefetchPolicy
from forgepulse.sources.landing import land_files
from forgepulse.sources.manifest import build_manifest_for_days
from forgepulse.warehouse.activity import read_event_dates
from forgepulse.warehouse.table import Table

log = logging.getLogger(__name__)

SUMMARY_MODEL = "lake_day_summary"
REPORT_MODEL = "event_day_report"


class DailyRun(NamedTuple):
    """One day's result: its status, the source's file count and any unusable files (`gaps`).

    `freshness` is the table's freshness status at the end of the day, set only if models were run.
    """

    source_date: dt.date
    status: str
    files: int = 0
    gaps: Sequence[str] = ()
    freshness: str | None = None


def daily_ingest(
    run_date: dt.date,
    source_url: str,
    lake: str,
    table: Table,
    database: str,
    models: Sequence[Model] | None = None,
) -> DailyRun:
    """Land and verify a day's 24 files, append them to the table, then run the models.

    The resulting status is `loaded` or `blocked`. A rerun fetches only files that are missing,
    corrupt or differ in size from the source, and never loads the day twice. `models` defaults to
    the `lake_day_summary` model set.
    """
    actions = loads.plan_backfill(table, run_date, run_date)
    refetch = (
        RefetchPolicy.IF_CORRUPT
        if actions[run_date] == "skip"
        else RefetchPolicy.IF_DIFFERENT
    )
    (run,) = _land_days(table.spark, [run_date], source_url, lake, refetch, "loaded")
    if run.gaps:
        return run
    loads.execute_backfill_plan(lake, table, actions)
    return _run_models([run], table, database, _resolve_models(models, SUMMARY_MODEL))[
        0
    ]


def refetch_day(
    day: dt.date,
    source_url: str,
    lake: str,
    table: Table,
    database: str,
    models: Sequence[Model] | None = None,
) -> DailyRun:
    """Re-download a day's files, overwrite its rows in the table, and run the models.

    The resulting status is `reloaded`, or `blocked` with the table unchanged. A download replaces
    the lake's copy only after verification, so a corrupt download causes no data loss.
    """
    (run,) = _land_days(
        table.spark, [day], source_url, lake, RefetchPolicy.ALWAYS, "reloaded"
    )
    if run.gaps:
        return run
    loads.reload_day(lake, table, day)
    return _run_models([run], table, database, _resolve_models(models, SUMMARY_MODEL))[
        0
    ]


def backfill_from_source(
    start_date: dt.date,
    end_date: dt.date,
    source_url: str,
    lake: str,
    table: Table,
    database: str,
    models: Sequence[Model] | None = None,
    days_per_job: int = loads.DAYS_PER_JOB,
) -> list[DailyRun]:
    """Land, verify and load the table's missing days in a date range, then run the models once.

    Each day's status is `skipped`, `blocked` or `loaded`. Blocked days and a stale table do not
    stop the job, and reruns are idempotent. `models` defaults to the `event_day_report` model set.
    """
    actions = loads.plan_backfill(table, start_date, end_date)
    runs = {day: DailyRun(day, "skipped") for day in actions}
    for batch in itertools.batched(
        (day for day in actions if actions[day] != "skip"), days_per_job
    ):
        batch_runs = _land_days(
            table.spark, batch, source_url, lake, RefetchPolicy.IF_DIFFERENT, "loaded"
        )
        runs.update(zip(batch, batch_runs))
        loads.execute_backfill_plan(
            lake, table, {day: actions[day] for day in batch if not runs[day].gaps}
        )
    return _run_models(
        list(runs.values()), table, database, _resolve_models(models, REPORT_MODEL)
    )


def freshness_by_day(
    table: Table, start_date: dt.date, end_date: dt.date
) -> dict[dt.date, str]:
    """Return the table's freshness status at the end of each day; omitted days are in `error`.

    Only events within the error threshold of a day's end matter, so only those dates are read.
    """
    lookback_days = ERROR_AFTER.days + 1
    created_at = F.col("created_at")
    one_day = dt.timedelta(days=1)
    recent_df = read_event_dates(
        table, start_date - lookback_days * one_day, end_date + one_day
    )
    # An event at exactly midnight counts toward the day that just ended.
    effective_date = F.date_from_unix_date(
        F.floor((F.unix_micros(created_at) - 1) / 86_400e6).cast("int")
    )
    latest_df = (
        recent_df.where(created_at <= midnight(end_date + one_day))
        .groupBy(effective_date.alias("ends"))
        .agg(F.max(created_at).alias("latest"))
        .coalesce(1)
        .withColumn(
            "day", F.explode(F.sequence("ends", F.date_add("ends", lookback_days)))
        )
        .groupBy("day")
        .agg(F.max("latest").alias("latest"))
    )
    age_seconds = (
        F.unix_micros(at_hour("day", F.lit(24))) - F.unix_micros("latest")
    ) / 1e6
    return dict(latest_df.select("day", freshness_status(age_seconds)).collect())


def build_run_report(
    spark: SparkSession, runs: Sequence[DailyRun], database: str
) -> DataFrame:
    """Join each run's result to its day's summary metrics, filling missing metrics with zero."""
    rows = [(run.source_date, run.files, run.status) for run in runs]
    runs_df = create_literal_table(
        spark, rows, "source_date date, files int, status string"
    )
    if not spark.catalog.tableExists(f"{database}.{SUMMARY_MODEL}"):
        return runs_df.withColumns(
            {name: F.lit(0).cast("bigint") for name in measures.MEASURE_NAMES}
        )
    summary_df = spark.table(f"{database}.{SUMMARY_MODEL}").select(
        "source_date", *measures.MEASURE_NAMES
    )
    return runs_df.join(summary_df, "source_date", "left").fillna(0)


def build_backfill_report(
    runs: Sequence[DailyRun], table: Table, database: str
) -> DataFrame:
    """Return each day's status, freshness, row count by source date and report totals."""
    spark = table.spark
    days = [run.source_date for run in runs]
    rows = [(run.source_date, run.status, run.freshness) for run in runs]
    in_range_df = table.read().where(F.col("source_date").between(min(days), max(days)))
    return (
        create_literal_table(spark, rows, "day date, status string, freshness string")
        .join(
            in_range_df.groupBy("source_date").count().toDF("day", "stored_rows"),
            "day",
            "left",
        )
        .join(spark.table(f"{database}.{REPORT_MODEL}"), "day", "left")
        .select(
            "day", "status", "stored_rows", "events", "commits", "users", "freshness"
        )
        .fillna(0)
    )


def _land_days(
    spark: SparkSession,
    days: Sequence[dt.date],
    source_url: str,
    lake: str,
    refetch: RefetchPolicy,
    success_status: str,
) -> list[DailyRun]:
    manifest_df = build_manifest_for_days(
        create_literal_table(spark, zip(days), "day date"), source_url
    )
    files = sorted(land_files(manifest_df, lake, refetch).collect())
    runs = []
    for day in days:
        day_files = [file for file in files if file.source_date == day]
        if gaps := [file.file_name for file in day_files if file.status != "landed"]:
            log.warning("%s is blocked by %s", day, ", ".join(gaps))
        file_count = sum(file.status != "missing" for file in day_files)
        runs.append(
            DailyRun(day, "blocked" if gaps else success_status, file_count, gaps)
        )
    return runs


def _run_models(
    runs: Sequence[DailyRun], table: Table, database: str, models: Sequence[Model]
) -> list[DailyRun]:
    """Check source freshness, which only logs a warning, then build and test the models."""
    freshness = freshness_by_day(table, runs[0].source_date, runs[-1].source_date)
    runs = [
        run._replace(freshness=freshness.get(run.source_date, "error")) for run in runs
    ]
    if (last_run := runs[-1]).freshness != "pass":
        log.warning(
            "freshness of %s after %s: %s",
            table.name,
            last_run.source_date,
            last_run.freshness,
        )
    build_models(table.spark, models, database, trust_journal=True, activity=table.name)
    return runs


def _resolve_models(
    models: Sequence[Model] | None, default_model_set: str
) -> Sequence[Model]:
    return load_bundled_models(default_model_set) if models is None else models
