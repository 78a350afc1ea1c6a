"""Tests for compacting large partitions, where merged files are written once and moved into place."""

import pytest
from pyspark.sql import functions as F

from forgepulse.storage import Location
from forgepulse.warehouse import compaction
from forgepulse.warehouse.activity import append_activity, with_event_date
from forgepulse.warehouse.compaction import compact, file_inventory
from forgepulse.warehouse.table import Table
from tests.builders import (
    JAN_1,
    SimulatedCrash,
    make_activity,
    utc_timestamp,
    get_file_mtimes,
    get_table_path,
    ids,
    stop,
    collect_sorted,
)
from tests.stages import collect_stage_metrics

ROW_COUNT = 40_000


@pytest.fixture
def large(spark, database) -> Table:
    df = spark.range(0, ROW_COUNT, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("noise"),
        (F.col("id") % 2).alias("part"),
    )
    table = Table.for_rows(df, f"{database}.large", "part")
    df.write.insertInto(table.name)
    return table


def test_large_partitions_are_read_and_written_once(spark, large):
    listing_row_count = large.files().count() + 2
    stages = collect_stage_metrics(spark, lambda: compact(large))
    assert sum(stage.rows_read for stage in stages) == ROW_COUNT + listing_row_count
    assert sum(stage.rows_written for stage in stages) == ROW_COUNT
    assert collect_sorted(file_inventory(large), "files") == [(1,)] * 2


@pytest.mark.parametrize("moves", [0, 1, 2, 4])
def test_crash_between_file_moves_does_not_lose_or_duplicate_rows(
    spark, large, monkeypatch, moves
):
    expected = collect_sorted(large.read())
    remaining_moves = iter(range(moves))

    def rename_or_crash(self, target, original_rename=Location.rename):
        if not str(target).endswith("/ready") and next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_rename(self, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "rename", rename_or_crash)
        compact(large, target_bytes=int(file_inventory(large).first().bytes / 1.5))
    spark.sql(f"DROP TABLE {large.name}")
    reopened = Table(spark, large.name, large.schema.toDDL(), ["part"])
    assert collect_sorted(reopened.read()) == expected
    assert collect_sorted(file_inventory(reopened), "files") == [(2,)] * 2


def test_crash_before_partition_truncation_does_not_duplicate_rows(large, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(large, "_insert", stop)
        compact(large)
    assert large.read().count() == ROW_COUNT


def test_write_once_compaction_preserves_nulls_duplicates_and_file_format(
    spark, database, monkeypatch
):
    monkeypatch.setattr(compaction, "WRITE_ONCE_BYTES", 0)
    df = make_activity(
        spark, {"id": "x", "created_at": utc_timestamp("01-02")}, {"id": ""}, {}
    )
    for _ in range(2):
        table = append_activity(df, f"{database}.a", "orc", compression="zlib")
    expected = collect_sorted(table.read())
    assert compact(table) == table.partitions()
    assert collect_sorted(spark.table(table.name)) == expected
    assert (
        len(get_file_mtimes(get_table_path(table), "source_date=*/*/part*.zlib.orc"))
        == 2
    )
    assert compact(table) == set()


def test_write_once_validates_rows_and_replaces_only_target_partitions(spark, table):
    existing_df = make_activity(
        spark, {"id": "kept", "source_date": JAN_1}, {"id": "old"}
    )
    append_activity(existing_df, table.name)
    new_df = with_event_date(
        make_activity(spark, {"id": "new", "created_at": utc_timestamp("01-02")})
    )
    validated_ids = []
    old_partitions = table.partitions(under="source_date=2015-01-02")
    table.replace_partitions(
        new_df,
        old_partitions,
        check=lambda df: validated_ids.extend(ids(df)),
        write_once=True,
    )
    assert validated_ids == ["new"] and ids(table.read()) == {"kept": 1, "new": 1}
    assert not old_partitions & table.partitions()
