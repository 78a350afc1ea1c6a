"""Batch loads from the lake into the activity table.

Each load runs as a single query plan: scan the days' files, flatten, rebalance and write.
"""

import datetime as dt
import itertools
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.operators.calendar import days_between
from forgepulse.operators.flatten import flatten_events, flatten_lines
from forgepulse.operators.rows import create_literal_table
from forgepulse.plans.journal import LakeFile, LoadJournal
from forgepulse.quality.quarantine import load_with_quarantine
from forgepulse.sources.lake import (
    ARRIVAL_ORDER,
    day_folder,
    days_in_lake,
    files_to_read,
    read_lines,
    scan_events,
)
from forgepulse.warehouse.activity import (
    day_of,
    replace_days,
    get_loaded_days,
    with_event_date,
)
from forgepulse.warehouse.merging import merge_activity
from forgepulse.warehouse.table import Table

log = logging.getLogger(__name__)

DAYS_PER_JOB = 90


def read_lake_activity(
    spark: SparkSession, lake: str, days: Sequence[dt.date]
) -> DataFrame:
    """Read the lake folders for `days` as activity rows, including `source_date`."""
    if not days:
        return create_literal_table(spark, [], schemas.ACTIVITY_HISTORY)
    events_df = scan_events(
        spark, [day_folder(lake, day) for day in days], schemas.EVENT_CORE
    )
    return flatten_events(events_df, "source_date")


def load_day(lake: str, table: Table, year: int, month: int, day: int) -> None:
    """Append one source date. A missing folder or a truncated file fails the load.

    Not idempotent: loading a day twice duplicates its rows, so use `reload_day` or `backfill` for
    reruns. The exception is a day whose last load was interrupted. Its rows are overwritten,
    because there is no way to tell how many of them that load wrote.
    """
    source_date = dt.date(year, month, day)
    if source_date in LoadJournal(table).unfinished_days():
        reload_day(lake, table, source_date)
    else:
        _append(
            table, read_lake_activity(table.spark, lake, [source_date]), [source_date]
        )


def reload_day(lake: str, table: Table, day: dt.date) -> None:
    """Overwrite one source date. Existing rows are kept until all of its files have been read."""
    activity = read_lake_activity(table.spark, lake, [day])
    _require_files(table.spark, lake, [day])
    _replace(table, activity, [day])


def load_valid_lines(
    lake: str, table: Table, day: dt.date, quarantine_table: str
) -> DataFrame:
    """Append one source date's valid lines, and return its invalid lines from `quarantine_table`.

    Any rows an interrupted load left in the activity table for that day are deleted first.
    """
    lines_df = read_lines(table.spark, day_folder(lake, day))
    journal = LoadJournal(table)
    if day in journal.unfinished_days():
        _replace(table, read_lake_activity(table.spark, lake, []), [day])
    with journal.loading([day], _collect_source_files(lines_df)):
        quarantine_df = load_with_quarantine(lines_df, table, quarantine_table)
    return quarantine_df.where(F.col("source_date") == day)


def merge_days(
    lake: str, table: Table, start_date: dt.date, end_date: dt.date, rejects_table: str
) -> None:
    """Upsert a range of source dates by event id, keeping the last duplicate to arrive."""
    folders = [day_folder(lake, day) for day in days_between(start_date, end_date)]
    incoming_df = flatten_lines(read_lines(table.spark, folders), *ARRIVAL_ORDER)
    rewritten_partitions = merge_activity(
        table, incoming_df, ARRIVAL_ORDER, rejects_table
    )
    LoadJournal(table).note_change(
        map(day_of, rewritten_partitions), _collect_source_files(incoming_df)
    )


def plan_backfill(
    table: Table, start_date: dt.date, end_date: dt.date, reprocess: bool = False
) -> dict[dt.date, str]:
    """Decide whether to `load`, `reload` or `skip` each day in an inclusive range.

    Days already loaded are skipped, unless `reprocess` is set or their load was interrupted.
    """
    days = days_between(start_date, end_date)
    loaded_days = get_loaded_days(table, start_date, end_date)
    days_to_reload = LoadJournal(table).unfinished_days() | (
        loaded_days if reprocess else set()
    )
    return {
        day: (
            "reload"
            if day in days_to_reload
            else "skip" if day in loaded_days else "load"
        )
        for day in days
    }


def backfill(
    lake: str,
    table: Table,
    start_date: dt.date,
    end_date: dt.date,
    *,
    reprocess: bool = False,
    dry_run: bool = False,
    newest_first: bool = False,
    days_per_job: int = DAYS_PER_JOB,
) -> DataFrame:
    """Load a range of source dates from the available lake files and return each day's `action`.

    A dry run only returns the actions. Days are loaded and journaled in batches of `days_per_job`,
    and an interrupted backfill resumes from the first unfinished day. Each file is one task, so
    set `days_per_job` high enough to give every core a file. If a day to be reloaded is no longer
    in the lake, the backfill fails before writing anything, even in a dry run.
    """
    actions = plan_backfill(table, start_date, end_date, reprocess)
    _require_files(
        table.spark, lake, [day for day in actions if actions[day] == "reload"]
    )
    pending_days = sorted(
        (day for day in actions if actions[day] != "skip"), reverse=newest_first
    )
    for batch in itertools.batched([] if dry_run else pending_days, days_per_job):
        execute_backfill_plan(lake, table, {day: actions[day] for day in batch})
    return create_literal_table(
        table.spark, actions.items(), "source_date date, action string"
    )


def execute_backfill_plan(
    lake: str, table: Table, actions: Mapping[dt.date, str]
) -> None:
    """Run the loads and reloads from `plan_backfill`, using one job per action type."""
    for action, write in (("reload", _replace), ("load", _append)):
        if days := [day for day in actions if actions[day] == action]:
            available_days = days_in_lake(table.spark, lake, days)
            if missing_days := set(days) - set(available_days):
                log.warning(
                    "the lake has no files of %s",
                    ", ".join(map(str, sorted(missing_days))),
                )
            if available_days:
                write(
                    table,
                    read_lake_activity(table.spark, lake, available_days),
                    available_days,
                )


def _require_files(spark: SparkSession, lake: str, days: Sequence[dt.date]) -> None:
    """Raise if a day has no lake files, as reloading an expired day would erase its only copy."""
    if missing_days := [
        str(day) for day in days if not files_to_read(spark, [day_folder(lake, day)])
    ]:
        raise FileNotFoundError(
            f"cannot reload {', '.join(missing_days)}: {lake} has no files of it"
        )


def _collect_source_files(df: DataFrame) -> list[LakeFile]:
    path_parts = (path.split("/")[-2:] for path in df.inputFiles())
    return [(dt.date.fromisoformat(day), name) for day, name in path_parts]


def _append(table: Table, activity: DataFrame, days: Sequence[dt.date]) -> None:
    with LoadJournal(table).loading(days, _collect_source_files(activity)):
        table.append(with_event_date(activity))
    log.info(
        "appended %d day(s), %s to %s, to %s",
        len(days),
        min(days),
        max(days),
        table.name,
    )


def _replace(table: Table, activity: DataFrame, days: Sequence[dt.date]) -> None:
    journal = LoadJournal(table)
    if journal.unfinished_days() & set(days):
        table.recover_partitions()
    with journal.loading(days, _collect_source_files(activity)):
        replace_days(table, activity, days)
    log.info(
        "replaced %d day(s), %s to %s, in %s",
        len(days),
        min(days),
        max(days),
        table.name,
    )
