"""Test warehouse table writes, repair and compaction, including crash recovery."""

import shutil

import pytest
from pyspark.sql import functions as F

from forgepulse.operators.flatten import flatten_events
from forgepulse.session import session_settings
from forgepulse.storage import Location
from forgepulse.warehouse import keyed
from forgepulse.warehouse.activity import (
    get_or_create_activity_table,
    append_activity,
    export_activity,
    read_export,
    replace_days,
    with_event_date,
)
from forgepulse.warehouse.catalog import save_table
from forgepulse.warehouse.compaction import compact, file_inventory
from forgepulse.warehouse.daily_summary import (
    build_daily_summary,
    refresh_daily_summary,
)
from forgepulse.warehouse.dimensions import upsert_repo_dimension
from forgepulse.warehouse.merging import deduplicate_activity, merge_activity
from forgepulse.warehouse.table import Table
from forgepulse.warehouse.widening import ADDED_COLUMNS, widen_activity_table
from tests.builders import (
    JAN_1,
    JAN_2,
    JAN_3,
    SimulatedCrash,
    make_activity,
    utc_timestamp,
    events,
    get_file_mtimes,
    get_table_path,
    unregister_partition,
    ids,
    collect_sorted,
)


@pytest.fixture
def fragmented(spark, table) -> Table:
    append_activity(
        make_activity(spark, {"id": "alone", "source_date": JAN_1}), table.name
    )
    df = make_activity(
        spark, {"id": "x", "created_at": utc_timestamp("01-02 10:00")}, {}
    )
    for _ in range(3):
        append_activity(df, table.name)
    return table


def test_append_preserves_existing_table_format_and_layout(spark, database):
    df = make_activity(spark, {"id": "1", "created_at": utc_timestamp("01-01 23:00")})
    table_name = f"{database}.a"
    append_activity(df, table_name, "orc", compression="zlib")
    table = append_activity(df.select(*reversed(df.columns)), table_name, "parquet")
    assert (
        collect_sorted(spark.table(table_name), "id", "source_date", "event_date")
        == [("1", JAN_2, JAN_1)] * 2
    )
    assert all(path.endswith(".zlib.orc") for path in table.read().inputFiles())


@pytest.mark.parametrize("options", [{}, {"partitionOverwriteMode": "dynamic"}])
def test_replace_days_preserves_other_partitions(spark, database, options):
    df = make_activity(spark, {"id": "kept", "source_date": JAN_1}, {"id": "old"})
    table = append_activity(df, f"{database}.a", **options)
    replace_days(
        table,
        make_activity(spark, {"id": "new", "created_at": utc_timestamp("01-02")}),
        [JAN_2],
    )
    assert ids(table.read()) == {"kept": 1, "new": 1}


def test_replace_days_rejects_table_with_static_overwrite_mode(spark, database):
    df = make_activity(spark, {"id": "kept", "source_date": JAN_1}, {"id": "old"})
    table = append_activity(df, f"{database}.a", partitionOverwriteMode="static")
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        replace_days(table, make_activity(spark, {"id": "new"}), [JAN_2])
    assert ids(table.read()) == {"kept": 1, "old": 1}


def test_replace_days_rejects_table_not_partitioned_by_source_date(spark, database):
    df = make_activity(spark, {"id": "kept", "source_date": JAN_1})
    table_name = Table.for_rows(with_event_date(df), f"{database}.a", "event_date").name
    with pytest.raises(ValueError, match="partition columns"):
        replace_days(
            append_activity(df, table_name),
            make_activity(spark, {"id": "new"}),
            [JAN_2],
        )
    assert ids(spark.table(table_name)) == {"kept": 1}


def test_append_missing_skips_rows_in_unregistered_partition(spark, table):
    df = with_event_date(
        make_activity(
            spark, {"id": "1"}, {"id": "1"}, created_at=utc_timestamp("01-02")
        )
    )
    table.append_missing(df)
    unregister_partition(table, JAN_2)
    table.append_missing(df)
    assert ids(table.read()) == {"1": 1}


def test_save_table_removes_old_partitions_despite_dynamic_overwrite_mode(
    spark, database
):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for day in (JAN_1, JAN_2):
            df = make_activity(spark, {}, source_date=day)
            saved_df = save_table(df, f"{database}.a", ["source_date"])
    assert collect_sorted(saved_df, "source_date") == [(JAN_2,)]


def test_table_dropped_from_catalog_is_recovered_from_storage(spark, fragmented):
    spark.sql(f"DROP TABLE {fragmented.name}")
    assert get_or_create_activity_table(spark, fragmented.name).read().count() == 7


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(fragmented):
    rows_before = collect_sorted(fragmented.read())
    unfragmented_mtimes = get_file_mtimes(
        get_table_path(fragmented), "source_date=2015-01-01/**/*"
    )
    assert len(compact(fragmented)) == 2
    assert collect_sorted(file_inventory(fragmented), "files") == [(1,)] * 3
    assert collect_sorted(fragmented.read()) == rows_before
    compacted_mtimes = get_file_mtimes(get_table_path(fragmented))
    assert unfragmented_mtimes.items() <= compacted_mtimes.items()
    assert compact(fragmented) == set()
    assert get_file_mtimes(get_table_path(fragmented)) == compacted_mtimes


def test_compaction_includes_unregistered_partition(fragmented):
    unregister_partition(fragmented, JAN_2)
    assert len(compact(fragmented)) == 2
    assert ids(fragmented.read())["x"] == 3


def test_compaction_raises_when_file_count_is_not_reduced(spark, fragmented):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        with pytest.raises(RuntimeError, match="as fragmented as before"):
            compact(fragmented)
    assert fragmented.read().count() == 7


def test_compaction_splits_partition_larger_than_target_size(spark, database):
    df = spark.range(0, 40_000, numPartitions=20).select(
        F.sha2(F.col("id").cast("string"), 256).alias("noise"), F.lit(1).alias("part")
    )
    table = Table.for_rows(df, f"{database}.large", "part")
    df.write.insertInto(table.name)
    compact(table, target_bytes=int(file_inventory(table).first().bytes / 3.5))
    assert file_inventory(table).first().files == 4
    assert collect_sorted(table.read()) == collect_sorted(df)


@pytest.mark.parametrize("old_files_are_gone", [False, True])
def test_crash_during_partition_swap_loses_no_rows(
    spark, fragmented, monkeypatch, old_files_are_gone
):
    def simulate_crash(*_):
        if old_files_are_gone:
            shutil.rmtree(get_table_path(fragmented) / "source_date=2015-01-02")
        raise SimulatedCrash

    monkeypatch.setattr(fragmented, "_insert", simulate_crash)
    with pytest.raises(SimulatedCrash):
        compact(fragmented)
    reopened_table = append_activity(
        make_activity(spark, {"id": "later"}), fragmented.name
    )
    assert ids(reopened_table.read()) == {"alone": 1, "x": 3, None: 3, "later": 1}


def test_merge_moves_ids_between_partitions_and_is_idempotent(
    spark, database, fragmented
):
    unaffected_mtimes = get_file_mtimes(
        get_table_path(fragmented), "source_date=2015-01-01/**/*"
    )
    incoming_df = make_activity(
        spark,
        {"id": "x", "count_commits": 1},
        {"id": "x", "count_commits": 2},
        {"id": "new"},
        {"count_commits": 9},
        source_date=JAN_3,
    )
    for _ in range(2):
        merge_activity(
            fragmented, incoming_df, ["count_commits"], f"{database}.rejected"
        )
        assert collect_sorted(
            fragmented.read(), "id", "source_date", "count_commits"
        ) == [
            *[(None, JAN_2, 0)] * 3,
            ("alone", JAN_1, 0),
            ("new", JAN_3, 0),
            ("x", JAN_3, 2),
        ]
        assert collect_sorted(spark.table(f"{database}.rejected"), "count_commits") == [
            (9,)
        ]
    assert (
        unaffected_mtimes.items() <= get_file_mtimes(get_table_path(fragmented)).items()
    )


def test_deduplication_accounts_for_every_row(spark, database, fragmented):
    deduplicated_df = deduplicate_activity(
        fragmented.read(), f"{database}.repaired", f"{database}.aside"
    )
    assert collect_sorted(deduplicated_df, "id", "copies") == [("alone", 1), ("x", 3)]
    assert ids(spark.table(f"{database}.aside")) == {None: 3}


def test_summary_refresh_rewrites_only_dates_with_late_events(spark, database):
    df = with_event_date(
        make_activity(
            spark,
            {"source_date": JAN_1, "created_at": utc_timestamp("01-01 10:00")},
            {"source_date": JAN_2, "created_at": utc_timestamp("01-02 10:00")},
            {"source_date": JAN_3, "created_at": utc_timestamp("01-01 11:00")},
            {"source_date": JAN_3},
            user_name="ann",
        )
    )
    table_name = f"{database}.summary"
    initial_files = build_daily_summary(
        df.where(F.col("source_date") < JAN_3), table_name
    ).inputFiles()
    for _ in range(2):
        summary_df = refresh_daily_summary(df, table_name, JAN_3)
        expected = [(None, 1, 1), (JAN_1, 2, 1), (JAN_2, 1, 1)]
        assert collect_sorted(summary_df, "event_date", "events", "users") == expected
    (unchanged_file,) = set(initial_files) & set(summary_df.inputFiles())
    assert "event_date=2015-01-02" in unchanged_file


def test_late_event_does_not_overwrite_newer_repo_name(spark, database):
    def upsert_repos(*repo_events):
        rows = [
            {"repo_id": repo_id, "repo_name": name, "created_at": utc_timestamp(time)}
            for repo_id, name, time in repo_events
        ]
        repos_df = upsert_repo_dimension(
            make_activity(spark, *rows), f"{database}.repos"
        )
        return collect_sorted(repos_df, "repo_id", "repo_name", "merge_action")

    upsert_repos((1, "new", "01-05"), (1, None, "01-09"))
    late_batch_result = upsert_repos((1, "old", "01-01"), (2, "", "01-01"))
    assert late_batch_result == [(1, "new", "updated"), (2, None, "inserted")]
    assert upsert_repos((1, "newer", "01-07")) == [
        (1, "newer", "updated"),
        (2, None, "kept"),
    ]


def test_upsert_writes_only_changed_rows_and_replay_is_noop(spark, database):
    def make_df(row_count, value):
        return spark.range(row_count).withColumn("value", F.lit(value))

    table = keyed.KeyedTable(make_df(0, ""), f"{database}.totals", ["id"])
    table.upsert(make_df(100_000, "old"), 0)
    mtimes_before = get_file_mtimes(get_table_path(table.log))
    table.upsert(make_df(100, "new"), 1)
    mtimes_after = get_file_mtimes(get_table_path(table.log))
    assert (
        mtimes_before.items() < mtimes_after.items()
        and table.log.read().count() == 100_100
    )
    table.upsert(make_df(100, "new"), 1)
    assert get_file_mtimes(get_table_path(table.log)) == mtimes_after
    assert collect_sorted(spark.table(table.name).groupBy("value").count()) == [
        ("new", 100),
        ("old", 99_900),
    ]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_log_compaction_purges_superseded_and_deleted_rows(
    spark, database, monkeypatch, partition_by
):
    monkeypatch.setattr(keyed, "VERSIONS_PER_GENERATION", 2)

    def make_df(start, end, value):
        return spark.range(start, end).selectExpr(
            "id", f"{value} AS value", "1 AS part"
        )

    table = keyed.KeyedTable(
        make_df(0, 0, 0), f"{database}.totals", ["id"], partition_by
    )
    table.upsert(make_df(0, 10, 0), 0)
    table.upsert(make_df(0, 0, 2), 2, deleted=make_df(9, 10, 0))
    for version in range(3, 8):
        table.upsert(make_df(0, 3, version), version)
    assert collect_sorted(table.read(), "id", "value") == [
        (n, 7 * (n < 3)) for n in range(9)
    ]
    assert table.log.read().count() < 18


def test_append_recovers_from_crash_while_moving_files(spark, table, monkeypatch):
    def rename_then_crash(self, target, original_rename=Location.rename):
        original_rename(self, target)
        raise SimulatedCrash

    df = with_event_date(
        make_activity(spark, {"id": "a"}, {"id": "b", "source_date": JAN_1})
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "rename", rename_then_crash)
        table.append_whole(df, {"_notes/1": ""})
    assert table.has_receipt("_notes/1") and ids(spark.table(table.name)) == {
        "a": 1,
        "b": 1,
    }


def test_export_appends_by_event_date_with_write_options(spark, tmp_path):
    df = make_activity(
        spark, {"id": "", "created_at": utc_timestamp("01-01 23:59:59.000001")}, {}
    )
    destination = ("orc", str(tmp_path), {"compression": "zlib"})
    for _ in range(2):
        export_activity(df, *destination)
    expected = [(None, None, None)] * 2 + [
        ("", utc_timestamp("01-01 23:59:59.000001"), JAN_1)
    ] * 2
    assert (
        collect_sorted(
            read_export(spark, *destination), "id", "created_at", "event_date"
        )
        == expected
    )
    assert len(get_file_mtimes(tmp_path, "event_date=2015-01-01/part*.zlib.orc")) == 2


def test_widening_backfills_unambiguous_values_and_persists_after_catalog_drop(
    spark, table
):
    raw_df = events(
        spark,
        *[
            {
                "id": "sure",
                "actor": {"id": 1},
                "repo": {"name": "acme/a/b"},
                "org": {"id": 7},
            }
        ]
        * 2,
        *(
            {"id": "torn", "actor": {"id": actor}, "repo": {"name": "/a"}}
            for actor in (1, 2)
        ),
        {"actor": {"id": 3}},
    )
    unmatched_df = make_activity(spark, {"id": "old", "source_date": JAN_1})
    append_activity(
        flatten_events(raw_df, "source_date").union(unmatched_df), table.name
    )
    unaffected_mtimes = get_file_mtimes(
        get_table_path(table), "source_date=2015-01-01/**/*"
    )
    for _ in range(2):
        widen_activity_table(table, raw_df)
    assert (
        get_file_mtimes(get_table_path(table), "source_date=2015-01-01/**/*")
        == unaffected_mtimes
    )

    spark.sql(f"DROP TABLE {table.name}")
    reopened_table = append_activity(make_activity(spark, {"id": "later"}), table.name)
    compact(reopened_table)
    assert collect_sorted(reopened_table.read(), "id", *ADDED_COLUMNS) == [
        *[(event_id, None, None, None) for event_id in (None, "later", "old")],
        *[("sure", 1, "acme", 7)] * 2,
        *[("torn", None, "", None)] * 2,
    ]
