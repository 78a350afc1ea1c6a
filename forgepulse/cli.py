"""Command-line interface with one subcommand per scheduled or manually run job.

Exit codes let a scheduler distinguish failures: 1 for a job error, 2 for an invalid request,
and 3 for a data quality failure (a blocked day or a failed check).
"""

import argparse
import datetime as dt
import inspect
import logging
import tomllib
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.graph import communities, components, forks, influence, related, similar
from forgepulse.learning import bots, churn, forecast, recommendations, segments
from forgepulse.operators.calendar import days_between
from forgepulse.plans import daily as runs
from forgepulse.plans import loads, models, purge
from forgepulse.plans.journal import LoadJournal
from forgepulse.quality import audits, checks, profiles
from forgepulse.reports import (
    development,
    rankings,
    repos,
    slices,
    summary,
    tickets,
    trends,
    users,
)
from forgepulse.session import build_session
from forgepulse.sketches import active_counts, distributions
from forgepulse.sources import lake, landing, manifest
from forgepulse.storage import materialize
from forgepulse.streaming import ingest, matching, sessions, totals
from forgepulse.warehouse import (
    compaction,
    daily_summary,
    dimensions,
    merging,
    renames,
    widening,
)
from forgepulse.warehouse.activity import (
    get_or_create_activity_table,
    export_activity,
    read_event_dates,
)
from forgepulse.warehouse.catalog import create_database, save_table
from forgepulse.warehouse.table import Table

log = logging.getLogger(__package__)

BAD_REQUEST, BAD_DATA = 2, 3
PREVIEW_ROWS = 100


def _address(text: str) -> str:
    """Convert a bare path to an absolute URI, since executors have their own working directories."""
    return text if urlparse(text).scheme else Path(text).resolve().as_uri()


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


TABLE_REPORTS = _index_by_name(
    summary.activity_summary,
    slices.activity_summary_slices,
    rankings.top_repos_by_week,
    rankings.top_committers_by_month,
    rankings.trending_repos,
    trends.weekday_hour_profile,
    trends.weekly_type_trends,
    trends.rolling_active_users,
    trends.push_size_histogram,
    users.cohort_retention,
    users.user_sessions,
    users.contribution_streaks,
    users.peak_user_rates,
    repos.repo_growth_curves,
    repos.repo_lifecycle_by_week,
    repos.contributor_concentration,
    repos.star_fork_pull_funnel,
    renames.repo_name_history,
    dimensions.user_dimension,
    audits.repeated_load_audit,
    audits.conflicting_event_ids,
    audits.late_arrival_report,
    audits.hourly_volume_anomalies,
    components.collaboration_components,
    communities.repo_communities,
    influence.repo_influence_rank,
    related.related_repos,
    similar.similar_repos,
    distributions.push_size_quantiles,
    distributions.heavy_hitters,
    churn.predict_user_churn,
    bots.detect_bot_accounts,
    recommendations.recommend_repos,
    segments.segment_users,
    forecast.forecast_hourly_events,
)
LAKE_REPORTS = _index_by_name(
    tickets.pull_request_cycle_times,
    tickets.issue_first_response,
    tickets.open_issue_backlog,
    tickets.language_trends,
    development.commit_facts,
    development.commits_per_release,
    development.organisation_summary,
    development.branch_lifetimes,
    renames.user_login_history,
    forks.fork_lineage,
    profiles.payload_key_profile,
)
STREAMS = _index_by_name(
    ingest.deduplicate_events,
    totals.hourly_activity,
    totals.repo_totals,
    totals.star_bursts,
    totals.new_contributors,
    sessions.user_sessions,
    matching.fork_to_pull_request,
)

DATE_ARG_KWARGS = {
    "type": dt.date.fromisoformat,
    "required": True,
    "metavar": "YYYY-MM-DD",
}
NAME = {"metavar": "NAME", "help": "one of %(choices)s"}
FLAG_ARG_KWARGS = {"action": "store_true"}
OPTIONS = {
    "--source": {
        "type": _address,
        "required": True,
        "help": "URL or folder of the hourly files",
    },
    "--lake": {"required": True, "help": "folder of the lake"},
    "--warehouse": {"help": "folder of the database, if the catalog does not know it"},
    "--database": {"default": "forgepulse"},
    "--table": {"default": "activity", "help": "name of the activity table"},
    "--date": DATE_ARG_KWARGS,
    "--first-day": DATE_ARG_KWARGS,
    "--last-day": DATE_ARG_KWARGS,
    "--created-between": {
        **DATE_ARG_KWARGS,
        "required": False,
        "nargs": 2,
        "help": "read only these dates",
    },
    "--year": {"type": int, "required": True},
    "--month": {"type": int, "required": True},
    "--day": {"type": int, "required": True},
    "--first-hour": {"type": int, "default": 0},
    "--last-hour": {"type": int, "default": 23},
    "--reprocess": {
        **FLAG_ARG_KWARGS,
        "help": "also replace the days that are already loaded",
    },
    "--dry-run": {
        **FLAG_ARG_KWARGS,
        "help": "show what would be done and write nothing",
    },
    "--newest-first": FLAG_ARG_KWARGS,
    "--days-per-job": {"type": int, "default": loads.DAYS_PER_JOB},
    "--models": {
        "type": Path,
        "help": "TOML file of SQL models, instead of the bundled ones",
    },
    "--as-of": {
        "type": dt.datetime.fromisoformat,
        "required": True,
        "help": "UTC unless it says",
    },
    "--connector": {"required": True, "help": "name of an installed Spark data source"},
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
    },
    "--location": {"help": "folder to export to, for a file format"},
    "--findings": {
        "help": "folder for whole results, if not _findings in the lake or database"
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {"help": "keep running with this interval, such as '5 minutes'"},
    "report": {"choices": TABLE_REPORTS, **NAME},
    "lake_report": {"choices": LAKE_REPORTS, **NAME},
    "job": {"choices": STREAMS, **NAME},
    "--save-as": {"required": True, "help": "table to store the result in"},
    "--set": {
        "type": tomllib.loads,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the report or stream, such as k=20 or cutoff=2015-03-23",
    },
}
WAREHOUSE_OPTIONS = ("--warehouse", "--database", "--table")
DATE_RANGE_OPTIONS = ("--first-day", "--last-day")

COMMANDS: dict[Callable, Sequence[str]] = {}


def command(*options: str) -> Callable:
    """Register a subcommand with the given options. Handlers return True on a data quality failure."""

    def register(function: Callable) -> Callable:
        COMMANDS[function] = options
        return function

    return register


@command("--date", "--source", "--lake", *WAREHOUSE_OPTIONS, "--models")
def daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest and load one day, then rebuild and test the models."""
    table = _table(spark, args)
    sql_models = _load_models(args, runs.SUMMARY_MODEL)
    run = runs.daily_ingest(
        args.date, args.source, args.lake, table, args.database, sql_models
    )
    if args.models is None:
        _show_preview(runs.build_run_report(spark, [run], args.database))
    return bool(run.gaps)


@command("--date", "--source", "--lake", *WAREHOUSE_OPTIONS, "--models")
def refetch_day(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Refetch one day, overwrite its files and rows, then rebuild and test the models."""
    table = _table(spark, args)
    sql_models = _load_models(args, runs.SUMMARY_MODEL)
    run = runs.refetch_day(
        args.date, args.source, args.lake, table, args.database, sql_models
    )
    return bool(run.gaps)


@command(
    *DATE_RANGE_OPTIONS,
    "--source",
    "--lake",
    *WAREHOUSE_OPTIONS,
    "--models",
    "--days-per-job",
)
def backfill_from_source(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest and load the table's missing days in a date range, then rebuild and test the models."""
    locations = (args.source, args.lake, _table(spark, args), args.database)
    results = runs.backfill_from_source(
        args.first_day,
        args.last_day,
        *locations,
        _load_models(args, runs.REPORT_MODEL),
        args.days_per_job,
    )
    for run in results:
        print(f"{run.source_date} {run.status}, freshness {run.freshness}")
    return any(run.gaps for run in results)


@command(
    "--source",
    "--lake",
    *DATE_RANGE_OPTIONS,
    "--first-hour",
    "--last-hour",
    "--findings",
)
def land(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy hourly files into the lake and report any missing from the source."""
    expected_files = manifest.build_hourly_manifest(
        spark,
        args.first_day,
        args.last_day,
        args.source,
        args.first_hour,
        args.last_hour,
    )
    report = landing.land_files(expected_files, args.lake)
    return _report_findings(report.where("status <> 'landed'"), "not_landed", args)


@command("--lake", *DATE_RANGE_OPTIONS, "--findings")
def check_lake(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Report missing, empty, unexpected and corrupt files in a date range."""
    days = days_between(args.first_day, args.last_day)
    expected_files = manifest.build_hourly_manifest(
        spark, args.first_day, args.last_day, args.lake
    )
    listing = materialize(landing.list_lake(spark, args.lake, days))
    findings = {
        "missing_hours": manifest.missing_hours(expected_files, listing),
        "stray_files": manifest.stray_files(listing),
        "corrupt_files": landing.verify_lake_files(spark, args.lake, days).where(
            "status <> 'ok'"
        ),
    }
    return any([_report_findings(rows, name, args) for name, rows in findings.items()])


@command("--year", "--month", "--day", "--lake", *WAREHOUSE_OPTIONS)
def load_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one day of lake data to the activity table."""
    loads.load_day(args.lake, _table(spark, args), args.year, args.month, args.day)


@command("--date", "--lake", *WAREHOUSE_OPTIONS)
def reload_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite one day of the activity table from the lake."""
    loads.reload_day(args.lake, _table(spark, args), args.date)


@command("--date", "--lake", "--connector", "--location", "--option")
def export_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one day of lake data to an external warehouse through its Spark connector."""
    activity = loads.read_lake_activity(spark, args.lake, [args.date])
    export_activity(activity, args.connector, args.location, dict(args.option))


@command("--date", "--lake", *WAREHOUSE_OPTIONS)
def load_valid_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one day of lake data, writing invalid lines to <table>_quarantine."""
    table = _table(spark, args)
    rejected = loads.load_valid_lines(
        args.lake, table, args.date, f"{table.name}_quarantine"
    )
    _show_preview(rejected.groupBy("reason").count())


@command(
    *DATE_RANGE_OPTIONS,
    "--lake",
    *WAREHOUSE_OPTIONS,
    "--reprocess",
    "--dry-run",
    "--newest-first",
    "--days-per-job",
)
def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a date range from the lake, or resume an interrupted backfill."""
    actions = loads.backfill(
        args.lake,
        _table(spark, args),
        args.first_day,
        args.last_day,
        reprocess=args.reprocess,
        dry_run=args.dry_run,
        newest_first=args.newest_first,
        days_per_job=args.days_per_job,
    )
    actions.show(actions.count())


@command(*DATE_RANGE_OPTIONS, "--lake", *WAREHOUSE_OPTIONS)
def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a date range from the lake by event id; rows without an id go to <table>_rejected."""
    table = _table(spark, args)
    loads.merge_days(
        args.lake, table, args.first_day, args.last_day, f"{table.name}_rejected"
    )


@command("--lake", "--checkpoint", "--every", *WAREHOUSE_OPTIONS)
def load_new_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the lake files that have arrived since the last run."""
    query = ingest.load_new_files(
        args.lake, _table(spark, args), args.checkpoint, args.every
    )
    query.awaitTermination()


@command("--lake", *WAREHOUSE_OPTIONS)
def purge_private(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete non-public events from the lake and the activity table."""
    removed = purge.purge_private_events(args.lake, _table(spark, args))
    _show_preview(removed.groupBy("store").agg(F.sum("removed").alias("removed")))


@command(*DATE_RANGE_OPTIONS, "--lake", *WAREHOUSE_OPTIONS)
def widen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add account, owner and organisation columns to the activity table from a lake date range."""
    table = _table(spark, args)
    events = lake.scan_events(spark, _day_partition_paths(spark, args))
    LoadJournal(table).note_change(widening.widen_activity_table(table, events))


@command(*WAREHOUSE_OPTIONS)
def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the activity table's small files."""
    print(f"rewrote {len(compaction.compact(_table(spark, args)))} partitions")


@command(*WAREHOUSE_OPTIONS, "--save-as")
def deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a copy of the activity table deduplicated by event id."""
    activity = _read_activity(spark, args)
    table_name = f"{args.database}.{args.save_as}"
    merging.deduplicate_activity(activity, table_name, f"{table_name}_without_id")


@command("--date", *WAREHOUSE_OPTIONS)
def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the daily summary, daily sketches and repository dimension for a loaded day."""
    activity = _read_activity(spark, args)
    database = args.database
    daily_summary.refresh_daily_summary(
        activity, f"{database}.daily_summary", args.date
    )
    active_counts.refresh_daily_sketches(
        activity, f"{database}.daily_sketches", args.date
    )
    dimensions.refresh_repo_dimension(activity, f"{database}.repos", args.date)


@command(*WAREHOUSE_OPTIONS, "--models")
def build_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and test SQL models (the monthly report by default)."""
    table = _table(spark, args)
    models.build_models(
        spark, _load_models(args, "monthly_report"), args.database, activity=table.name
    )


@command(*WAREHOUSE_OPTIONS, "--findings")
def check_table(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Report failed not-null and uniqueness checks on the activity table."""
    results = checks.check_activity(_read_activity(spark, args))
    return _report_findings(results.where("failures > 0"), "failed_tests", args)


@command("--as-of", *WAREHOUSE_OPTIONS, "--findings")
def freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the freshness of the activity table, overall and per event type."""
    as_of = args.as_of.replace(tzinfo=args.as_of.tzinfo or dt.UTC)
    results = checks.source_freshness(
        _read_activity(spark, args), "created_at", as_of, per="type"
    )
    _report_findings(results := materialize(results), "freshness", args)
    return not results.where("scope = 'table' AND status = 'error'").isEmpty()


@command(*DATE_RANGE_OPTIONS, "--lake", *WAREHOUSE_OPTIONS, "--findings")
def reconcile(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Report the days in a date range on which the lake and the activity table differ."""
    days = lake.days_in_lake(
        spark, args.lake, days_between(args.first_day, args.last_day)
    )
    in_range = F.col("source_date").between(args.first_day, args.last_day)
    comparison = audits.reconcile(
        loads.read_lake_activity(spark, args.lake, days),
        _read_activity(spark, args).where(in_range),
    )
    return _report_findings(
        comparison.where("missing_rows + surplus_rows > 0"), "differing_days", args
    )


@command(*DATE_RANGE_OPTIONS, "--lake", "--findings")
def field_drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the top-level fields and JSON types of the raw lines in a date range."""
    lines = lake.read_lines(spark, _day_partition_paths(spark, args))
    _report_findings(profiles.raw_field_drift(lines), "field_drift", args)


@command("report", "--set", "--save-as", "--created-between", *WAREHOUSE_OPTIONS)
def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the activity table and save the result."""
    if args.created_between:
        activity = read_event_dates(_table(spark, args), *args.created_between)
    else:
        activity = _read_activity(spark, args)
    report_df = _call_with_params(TABLE_REPORTS[args.report], args, activity)
    _show_preview(save_table(report_df, _prepare_result_table(spark, args)))


@command(
    "lake_report",
    "--set",
    "--save-as",
    *DATE_RANGE_OPTIONS,
    "--lake",
    *WAREHOUSE_OPTIONS,
)
def lake_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the lake's nested events for a date range and save the result."""
    events = lake.scan_events(spark, _day_partition_paths(spark, args))
    report_df = _call_with_params(LAKE_REPORTS[args.lake_report], args, events)
    _show_preview(save_table(report_df, _prepare_result_table(spark, args)))


@command(
    "job", "--set", "--save-as", "--lake", "--checkpoint", "--every", *WAREHOUSE_OPTIONS
)
def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as events arrive in the lake."""
    job = STREAMS[args.job]
    inputs = [ingest.stream_events(spark, args.lake)]
    if job is totals.new_contributors:
        inputs.append(_read_activity(spark, args))
    table_name = _prepare_result_table(spark, args)
    _call_with_params(
        job, args, *inputs, table_name, args.checkpoint, args.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("forgepulse", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for function, options in COMMANDS.items():
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subcommand = subcommands.add_parser(name, help=help_text, description=help_text)
        subcommand.set_defaults(run=function)
        for option in options:
            subcommand.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return BAD_DATA if args.run(spark or build_session(), args) else 0
    except (models.ModelTestError, lake.UnexpectedFiles, purge.UnpurgedFiles) as exc:
        log.error("%s", exc)
        return BAD_DATA
    except (ValueError, FileExistsError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return BAD_REQUEST


def _table(spark: SparkSession, args: argparse.Namespace) -> Table:
    database = create_database(spark, args.database, args.warehouse)
    return get_or_create_activity_table(spark, f"{database}.{args.table}")


def _read_activity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _table(spark, args).read()


def _prepare_result_table(spark: SparkSession, args: argparse.Namespace) -> str:
    return f"{create_database(spark, args.database, args.warehouse)}.{args.save_as}"


def _day_partition_paths(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    days = lake.days_in_lake(
        spark, args.lake, days_between(args.first_day, args.last_day)
    )
    return [lake.day_folder(args.lake, day) for day in days]


def _load_models(args: argparse.Namespace, default: str) -> list[models.Model]:
    if args.models is None:
        return models.load_bundled_models(default)
    return models.models_from_toml(args.models.read_text("utf-8"))


def _call_with_params(function: Callable, args: argparse.Namespace, *inputs):
    """Call a report or streaming job with the parameters given by --set."""
    parameters = {
        name: value for setting in args.set for name, value in setting.items()
    }
    try:
        inspect.signature(function).bind(*inputs, **parameters)
    except TypeError as exc:
        raise ValueError(f"--set does not fit {function.__name__}: {exc}") from None
    return function(*inputs, **parameters)


def _show_preview(rows: DataFrame) -> None:
    rows.show(PREVIEW_ROWS, truncate=60)


def _report_findings(rows: DataFrame, name: str, args: argparse.Namespace) -> bool:
    """If there are rows, write them as JSON Lines to a new directory, preview them and return True."""
    rows = materialize(rows)
    if count := rows.count():
        output_dir = (
            f"{_findings_dir(rows.sparkSession, args)}/{name}-{uuid.uuid4().hex[:12]}"
        )
        rows.hint("rebalance").write.json(output_dir)
        _show_preview(rows)
        print(f"all {count} rows are in {output_dir}")
    return count > 0


def _findings_dir(spark: SparkSession, args: argparse.Namespace) -> str:
    base_dir = (
        args.lake
        if "lake" in args
        else spark.catalog.getDatabase(args.database).locationUri
    )
    return args.findings or f"{base_dir}/_findings"
