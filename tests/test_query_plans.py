"""Tests for physical plan properties that matter at scale but do not show in results on small data."""

import re
from types import SimpleNamespace

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from forgepulse.operators.flatten import flatten_events
from forgepulse.operators.rows import top_k
from forgepulse.plans.loads import read_lake_activity
from forgepulse.reports import queries as reports
from forgepulse.sources.extracts import activity_history, lake_events
from forgepulse.storage import Location, checkpoint_root, materialize, release_snapshots
from forgepulse.warehouse.activity import (
    append_activity,
    read_event_dates,
    repartition_by_time,
)
from forgepulse.warehouse.daily_summary import (
    build_daily_summary,
    refresh_daily_summary,
)
from tests.builders import (
    JAN_1,
    JAN_2,
    make_activity,
    utc_timestamp,
    get_table_path,
    ids,
    make_event_line,
    write_hourly_file,
)
from tests.compare import discover_queries


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_load_parses_once_and_shuffles_once_without_python_udfs(
    spark, tmp_path, plan_of
):
    write_hourly_file(tmp_path, JAN_2, 0, make_event_line("1"))
    plan = plan_of(
        repartition_by_time(read_lake_activity(spark, str(tmp_path), [JAN_2]))
    )
    # Exclude the conditional second parse, which runs only on lines with a number in a string field.
    parse_count = plan.count("from_json") - plan.count("THEN from_json")
    assert (parse_count, plan.count("Exchange"), plan.count("Python")) == (1, 1, 0)


def test_single_large_file_is_repartitioned_before_parsing(
    spark, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr("forgepulse.sources.lake.LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    write_hourly_file(tmp_path, JAN_2, 0, *[make_event_line("1")] * 100)
    activity_df = read_lake_activity(spark, str(tmp_path), [JAN_2])
    assert re.search("from_json.*Exchange", plan_of(activity_df), re.DOTALL)
    assert activity_df.select(F.spark_partition_id()).distinct().count() == 8
    assert ids(activity_df) == {"1": 100}


def test_date_filtered_read_prunes_other_partitions(spark, table):
    rows = [
        {"id": day, "created_at": utc_timestamp(day)}
        for day in ("01-01", "01-02", "01-03")
    ]
    append_activity(make_activity(spark, *rows), table.name)
    # Corrupt the other partitions' files so the read fails if it opens any of them.
    for path in get_table_path(table).glob("*/event_date=2015-01-0[13]/*.parquet"):
        path.write_bytes(b"x" * path.stat().st_size)
    assert ids(read_event_dates(table, JAN_2, JAN_2)) == {"01-02": 1}
    assert ids(table.read(["source_date=2015-01-02/event_date=2015-01-02"])) == {
        "01-02": 1
    }


def test_summary_refresh_reads_only_affected_event_dates(spark, database, table):
    rows = [
        {"created_at": utc_timestamp("01-01"), "source_date": JAN_1},
        {"created_at": utc_timestamp("01-02")},
    ]
    append_activity(make_activity(spark, *rows), table.name)
    build_daily_summary(
        table.read().where("source_date < '2015-01-02'"), f"{database}.summary"
    )
    # Corrupt the unaffected partition's files so the refresh fails if it opens any of them.
    for path in get_table_path(table).glob("*/event_date=2015-01-01/*.parquet"):
        path.write_bytes(b"x" * path.stat().st_size)
    assert (
        refresh_daily_summary(table.read(), f"{database}.summary", JAN_2).count() == 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_data, plan_of):
    plan = plan_of(reports.trending_repos(spark, awkward_data), "formatted")
    assert "EqualTo(type,WatchEvent)" in plan
    assert (
        "struct<type:string,created_at:timestamp,user_name:string,repo_id:bigint>"
        in plan
    )


def test_flatten_prunes_unused_nested_actor_and_repo_fields(
    spark, awkward_data, plan_of
):
    plan = plan_of(flatten_events(lake_events(spark, awkward_data)), "formatted")
    assert "actor:struct<login:string>,repo:struct<id:bigint,name:string>" in plan


def test_top_k_limits_rows_before_shuffle(spark, awkward_data, plan_of):
    latest_df = top_k(
        activity_history(spark, awkward_data), 3, ["repo_id"], [F.desc("created_at")]
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", plan_of(latest_df), re.DOTALL
    )


@pytest.mark.parametrize(
    "query", discover_queries(reports), ids=lambda query: query.__name__
)
def test_reports_avoid_cross_joins_global_windows_and_python_udfs(
    spark, awkward_data, plan_of, query
):
    plan = plan_of(query(spark, awkward_data))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_snapshots_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    root = str(checkpoint_root(spark)).removeprefix("file:")
    assert paths and all(root in path for path in paths)


def test_release_deletes_snapshots_but_ignores_derived_dataframes(spark):
    snapshot = materialize(spark.range(3))
    snapshot_file = Location(spark, snapshot.inputFiles()[0])
    release_snapshots(snapshot.where("id > 0"))
    assert snapshot_file.exists()
    release_snapshots(snapshot, snapshot)
    assert not snapshot_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
