"""Tests for loads, reloads, backfills and daily ingestion on synthetic files, some deliberately corrupt."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from forgepulse.operators import measures
from forgepulse.plans import loads
from forgepulse.plans.daily import backfill_from_source, daily_ingest, refetch_day
from forgepulse.plans.journal import LoadJournal
from forgepulse.warehouse.activity import with_event_date
from forgepulse.warehouse.table import Table
from tests.builders import (
    JAN_1,
    JAN_2,
    JAN_3,
    JAN_4,
    SimulatedCrash,
    truncate_file,
    get_file_mtimes,
    get_table_path,
    unregister_partition,
    ids,
    make_event_line,
    collect_sorted,
    write_archive,
    write_hourly_file,
    write_source_day,
)

EXPECTED_ID_COUNTS = {"a": 1, "b": 1, "ahead": 1, None: 1, "c": 1}


@pytest.fixture
def lake(tmp_path) -> str:
    write_hourly_file(tmp_path, JAN_1, 0, make_event_line("a", "2015-01-01T00:00:00Z"))
    write_hourly_file(
        tmp_path,
        JAN_2,
        0,
        make_event_line("b"),
        make_event_line("ahead", "2015-01-03T04:00:00Z"),
        "not JSON",
    )
    write_hourly_file(tmp_path, JAN_3, 0, make_event_line("c", "2015-01-03T00:00:00Z"))
    return str(tmp_path)


def collect_actions(plan):
    return [action for _, action in collect_sorted(plan)]


def test_load_partitions_by_source_and_event_date_and_appends(lake, table):
    loads.load_day(lake, table, 2015, 1, 2)
    assert {
        name.removeprefix("source_date=2015-01-02/") for name in table.partitions()
    } == {
        "event_date=2015-01-02",
        "event_date=2015-01-03",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    }
    assert len(table.read().inputFiles()) == 3
    loads.load_day(lake, table, 2015, 1, 2)
    assert ids(table.read()) == {"b": 2, "ahead": 2, None: 2}


def test_load_fails_on_missing_day(lake, table):
    with pytest.raises(AnalysisException):
        loads.load_day(lake, table, 2015, 1, 4)


def test_truncated_file_fails_load_and_reload_without_modifying_table(
    lake, table, tmp_path
):
    loads.load_day(lake, table, 2015, 1, 1)
    truncate_file(write_hourly_file(tmp_path, JAN_1, 1, make_event_line("cut")))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loads.load_day(lake, table, 2015, 1, 1)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loads.reload_day(lake, table, JAN_1)
    assert ids(table.read()) == {"a": 1}


def test_reload_overwrites_only_target_day(lake, table, tmp_path):
    loads.backfill(lake, table, JAN_1, JAN_3)
    other_day_mtimes = get_file_mtimes(
        get_table_path(table), "source_date=2015-01-0[13]/**/*"
    )
    write_hourly_file(tmp_path, JAN_2, 0, make_event_line("new"))
    for _ in range(2):
        loads.reload_day(lake, table, JAN_2)
        assert ids(table.read()) == {"a": 1, "new": 1, "c": 1}
    assert len(table.partitions()) == 3
    assert table.spark.read.parquet(str(table.location)).count() == 3
    assert (
        get_file_mtimes(get_table_path(table), "source_date=2015-01-0[13]/**/*")
        == other_day_mtimes
    )


def test_backfill_skips_loaded_days_and_tolerates_missing_days(lake, table):
    loads.load_day(lake, table, 2015, 1, 2)
    assert collect_actions(loads.backfill(lake, table, JAN_1, JAN_4)) == [
        "load",
        "skip",
        "load",
        "load",
    ]
    assert collect_actions(loads.backfill(lake, table, JAN_1, JAN_4)) == [
        "skip",
        "skip",
        "skip",
        "load",
    ]
    assert ids(table.read()) == EXPECTED_ID_COUNTS


def test_dry_run_matches_executed_plan_without_writing(lake, table):
    for _ in range(2):
        loads.load_day(lake, table, 2015, 1, 2)
    mtimes_before = get_file_mtimes(get_table_path(table))
    dry_run_plan = loads.backfill(
        lake, table, JAN_1, JAN_3, reprocess=True, dry_run=True
    )
    assert get_file_mtimes(get_table_path(table)) == mtimes_before
    executed_plan = loads.backfill(
        lake, table, JAN_1, JAN_3, reprocess=True, newest_first=True
    )
    assert (
        collect_actions(dry_run_plan)
        == collect_actions(executed_plan)
        == ["load", "reload", "load"]
    )
    assert ids(table.read()) == EXPECTED_ID_COUNTS


def test_backfill_rejects_reversed_range_and_missing_lake_path(lake, table):
    with pytest.raises(ValueError, match="reversed"):
        loads.backfill(lake, table, JAN_3, JAN_1)
    with pytest.raises(FileNotFoundError):
        loads.backfill(f"{lake}/typo", table, JAN_1, JAN_3, reprocess=True)


@pytest.mark.parametrize(
    "committed, catalog_told",
    [("false", True), ("id = 'b'", True), ("true", True), ("id = 'b'", False)],
)
def test_backfill_resumes_after_crash(
    lake, table, monkeypatch, committed, catalog_told
):
    def append_then_crash(df):
        if df.first().source_date != JAN_2:
            return Table.append(table, df)
        Table.append(table, df.where(committed))
        if not catalog_told:
            unregister_partition(table, JAN_2)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "append", append_then_crash)
        loads.backfill(lake, table, JAN_1, JAN_3, days_per_job=1)
    completed_day_mtimes = get_file_mtimes(
        get_table_path(table), "source_date=2015-01-01/**/*"
    )

    loads.backfill(lake, table, JAN_1, JAN_3, days_per_job=1)

    assert ids(table.read()) == EXPECTED_ID_COUNTS
    assert (
        get_file_mtimes(get_table_path(table), "source_date=2015-01-01/**/*")
        == completed_day_mtimes
    )
    assert set(collect_actions(loads.backfill(lake, table, JAN_1, JAN_3))) == {"skip"}


def test_load_repairs_partially_written_day(lake, table):
    with pytest.raises(SimulatedCrash), LoadJournal(table).loading([JAN_2]):
        activity_df = with_event_date(
            loads.read_lake_activity(table.spark, lake, [JAN_2])
        )
        table.append(activity_df.where("id = 'b'"))
        raise SimulatedCrash
    loads.load_day(lake, table, 2015, 1, 2)
    assert collect_actions(loads.backfill(lake, table, JAN_1, JAN_3)) == [
        "load",
        "skip",
        "load",
    ]
    assert ids(table.read()) == EXPECTED_ID_COUNTS


@pytest.mark.parametrize("dry_run", [False, True])
def test_reprocessing_day_deleted_from_lake_fails_without_modifying_table(
    lake, table, tmp_path, dry_run
):
    loads.backfill(lake, table, JAN_1, JAN_3)
    mtimes_before = get_file_mtimes(get_table_path(table))
    shutil.rmtree(tmp_path / "data/2015-01-03")
    with pytest.raises(FileNotFoundError, match="2015-01-03"):
        loads.backfill(
            lake, table, JAN_1, JAN_3, reprocess=True, dry_run=dry_run, days_per_job=1
        )
    assert get_file_mtimes(get_table_path(table)) == mtimes_before


def test_reload_removes_unregistered_files_from_interrupted_load(lake, table, tmp_path):
    with pytest.raises(SimulatedCrash), LoadJournal(table).loading([JAN_1]):
        table.append(
            with_event_date(loads.read_lake_activity(table.spark, lake, [JAN_1]))
        )
        unregister_partition(table, JAN_1)
        raise SimulatedCrash
    write_hourly_file(tmp_path, JAN_1, 0, make_event_line("of another date"))
    loads.reload_day(lake, table, JAN_1)
    assert ids(table.spark.read.parquet(str(table.location))) == {"of another date": 1}


def test_load_does_not_commit_leftover_files_from_killed_job(lake, table):
    loads.load_day(lake, table, 2015, 1, 1)
    partition = "source_date=2015-01-01"
    shutil.copytree(
        get_table_path(table) / partition,
        get_table_path(table) / "_temporary/0/task_1_m_1" / partition,
    )
    for leftover in (get_table_path(table) / "_temporary").rglob("part-*"):
        leftover.rename(leftover.with_name("part-leftover.parquet"))
    loads.load_day(lake, table, 2015, 1, 3)
    assert ids(table.read()) == {"a": 1, "c": 1}


def test_merge_days_keeps_last_delivered_record(table, database, tmp_path):
    write_hourly_file(tmp_path, JAN_2, 9, make_event_line("x", "2015-01-02T03:00:00Z"))
    write_hourly_file(
        tmp_path,
        JAN_2,
        10,
        make_event_line("x"),
        make_event_line("x", "2015-01-01T00:00:00Z"),
    )
    loads.merge_days(str(tmp_path), table, JAN_2, JAN_2, f"{database}.rejected")
    assert collect_sorted(table.read(), "id", "event_date") == [("x", JAN_1)]


def test_validated_load_stores_valid_lines_and_quarantines_invalid_lines(
    lake, table, database
):
    rejected_df = loads.load_valid_lines(lake, table, JAN_2, f"{database}.quarantine")
    assert collect_sorted(rejected_df, "line", "reason") == [("not JSON", "unreadable")]
    assert ids(table.read()) == {"b": 1, "ahead": 1}


def test_daily_ingest_requires_complete_day_and_is_idempotent(
    spark, table, database, tmp_path
):
    source = tmp_path / "source"

    def run_ingest():
        return daily_ingest(JAN_2, str(source), str(tmp_path / "lake"), table, database)

    write_source_day(source, JAN_2)
    (source / "2015-01-02-3.json.gz").unlink()
    (source / "2015-01-02-4.json.gz").write_bytes(b"")
    blocked_run = run_ingest()
    assert (blocked_run.status, blocked_run.files, len(blocked_run.gaps)) == (
        "blocked",
        23,
        2,
    )
    assert table.read().isEmpty()

    write_source_day(source, JAN_2)
    assert [run_ingest().status for _ in range(2)] == ["loaded", "loaded"]
    summary_df = spark.table(f"{database}.lake_day_summary")
    assert collect_sorted(summary_df, "source_date", *measures.MEASURE_NAMES) == [
        (JAN_2, 24, 48, 1, 1, 0)
    ]


def test_corrupt_hourly_file_blocks_ingest_until_source_is_repaired(
    table, database, tmp_path
):
    source = tmp_path / "source"
    lake = tmp_path / "lake"
    write_source_day(source, JAN_2)
    truncate_file(source / "2015-01-02-5.json.gz")
    truncate_file(
        write_hourly_file(lake, JAN_2, 6, make_event_line("corrupt in the lake"))
    )
    write_hourly_file(
        lake, JAN_2, 7, make_event_line("outdated"), make_event_line("in the lake")
    )
    blocked_run = daily_ingest(JAN_2, str(source), str(lake), table, database)
    assert (blocked_run.status, blocked_run.files, blocked_run.gaps) == (
        "blocked",
        24,
        ["2015-01-02-5.json.gz"],
    )

    write_source_day(source, JAN_2)
    loaded_run = daily_ingest(JAN_2, str(source), str(lake), table, database)
    assert (loaded_run.status, loaded_run.freshness) == ("loaded", "pass")
    assert ids(table.read()) == {f"{JAN_2}/{hour}": 1 for hour in range(24)}


def test_daily_ingest_lists_only_modified_partitions(
    spark, table, database, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    lake = tmp_path / "lake"
    listed_days = []

    def files_spy(self, folders, list_files=Table.files):
        listed_days.append([folder[-2:] for folder in folders])
        return list_files(self, folders)

    def run_ingest(day):
        write_source_day(source, day)
        daily_ingest(day, str(source), str(lake), table, database)

    monkeypatch.setattr(Table, "files", files_spy)
    run_ingest(JAN_1)
    run_ingest(JAN_2)
    write_hourly_file(lake, JAN_1, 0)
    loads.reload_day(str(lake), table, JAN_1)
    run_ingest(JAN_3)
    assert listed_days == [["01"], ["02"], ["01", "03"]]
    assert collect_sorted(spark.table(f"{database}.lake_day_summary"), "events") == [
        (23,),
        (24,),
        (24,),
    ]


def test_refetch_replaces_files_and_rows_unless_source_is_corrupt(
    table, database, tmp_path
):
    source = tmp_path / "source"
    lake = tmp_path / "lake"
    ingest_args = (str(source), str(lake), table, database)
    write_source_day(source, JAN_2)
    daily_ingest(JAN_2, *ingest_args)
    landed_file = lake / "data/2015-01-02/2015-01-02-5.json.gz"
    state_before = landed_file.read_bytes(), ids(table.read())
    truncate_file(source / landed_file.name)
    assert refetch_day(JAN_2, *ingest_args).status == "blocked"
    assert (landed_file.read_bytes(), ids(table.read())) == state_before

    corrected_file = write_archive(
        source / landed_file.name, [make_event_line("new"), make_event_line("new")]
    )
    assert refetch_day(JAN_2, *ingest_args).status == "reloaded"
    assert (
        landed_file.read_bytes() == corrected_file.read_bytes()
        and len(get_file_mtimes(lake)) == 24
    )
    assert collect_sorted(
        table.spark.table(f"{database}.lake_day_summary"), "events"
    ) == [(25,)]


def test_backfill_from_source_continues_after_blocked_and_stale_days(
    lake, table, database, tmp_path
):
    loads.load_day(lake, table, 2015, 1, 1)
    write_source_day(tmp_path / "source", JAN_4)
    ingest_args = (
        str(tmp_path / "source"),
        str(tmp_path / "new lake"),
        table,
        database,
    )
    for last_day_status in ("loaded", "skipped"):
        runs = backfill_from_source(JAN_1, JAN_4, *ingest_args, days_per_job=2)
        assert [run.status for run in runs] == [
            "skipped",
            "blocked",
            "blocked",
            last_day_status,
        ]
        assert [run.freshness for run in runs] == ["pass", "warn", "error", "pass"]
        report_df = table.spark.table(f"{database}.event_day_report")
        assert collect_sorted(report_df, "day", "events") == [(JAN_1, 1), (JAN_4, 24)]
