"""Tests for the daily summary, including bounded task size at high user and repo cardinality."""

import pytest
from pyspark.sql import functions as F

from forgepulse.session import session_settings
from forgepulse.warehouse.activity import append_activity
from forgepulse.warehouse.daily_summary import (
    build_daily_summary,
    refresh_daily_summary,
)
from tests.builders import (
    JAN_1,
    JAN_2,
    JAN_3,
    make_activity,
    utc_timestamp,
    collect_sorted,
)
from tests.stages import collect_stage_metrics

ROWS_PER_FILE = 2000


@pytest.mark.parametrize("files", [16, 48])
def test_shuffle_rows_per_task_stay_bounded_as_input_grows(
    spark, database, tmp_path, files
):
    row_count = files * ROWS_PER_FILE
    id_col = F.col("id")
    spark.range(0, row_count, numPartitions=files).withColumns(
        {
            "user_name": F.when(id_col % 5 == 0, "bot").otherwise(
                F.sha1(id_col.cast("string"))
            ),
            "repo_id": id_col,
            "type": F.lit("PushEvent"),
            "count_commits": F.lit(1),
            "org_exists": F.lit(False),
            "source_date": F.lit(JAN_2),
            "event_date": F.lit(JAN_2),
        }
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    table_name = f"{database}.summary"
    max_file_bytes = max(
        path.stat().st_size for path in tmp_path.glob("rows/*.parquet")
    )
    settings = {
        "spark.forgepulse.bytesPerTask": str(max_file_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, settings):
        build_stages = collect_stage_metrics(
            spark, lambda: build_daily_summary(df, table_name)
        )
        refresh_stages = collect_stage_metrics(
            spark, lambda: refresh_daily_summary(df, table_name, JAN_2)
        )

    for stage in build_stages + refresh_stages:
        assert (
            max(stage.rows_shuffled, stage.rows_fetched) / stage.tasks
            <= 2 * ROWS_PER_FILE
        )
    expected = (row_count, row_count * 4 // 5 + 1, row_count)
    assert collect_sorted(spark.table(table_name), "events", "users", "repos") == [
        expected
    ]


def test_handles_nulls_duplicates_and_empty_input_without_changing_session_conf(
    spark, database, table
):
    summary_name = f"{database}.summary"
    original_conf = spark.conf.getAll
    assert build_daily_summary(table.read(), summary_name).isEmpty()
    late_event = {
        "id": "1",
        "type": "",
        "created_at": utc_timestamp("01-01"),
        "user_name": "",
        "repo_id": 0,
    }
    append_activity(
        make_activity(spark, late_event, late_event, {}, count_commits=2), table.name
    )
    for day in (JAN_2, JAN_3):
        summary_df = refresh_daily_summary(table.read(), summary_name, day)
        assert collect_sorted(summary_df) == [
            (None, None, 1, 2, 0, 0, 0),
            (JAN_1, "", 2, 4, 1, 1, 0),
        ]
    assert spark.conf.getAll == original_conf
