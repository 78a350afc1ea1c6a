"""Test that activity summary slices keep task size bounded with many users and repositories."""

from forgepulse.reports.slices import activity_summary_slices
from forgepulse.session import session_settings
from tests.builders import make_activity, utc_timestamp, collect_sorted
from tests.shuffles import collect_shuffle_metrics


def test_shuffle_partition_count_scales_with_event_count(spark):
    rows = [{"user_name": f"user{n}", "repo_id": n // 2} for n in range(1000)]
    with session_settings(spark, {"spark.forgepulse.rowsPerTask": "50"}):
        slices_df = activity_summary_slices(
            make_activity(spark, *rows, created_at=utc_timestamp("01-02"))
        )
    assert collect_sorted(
        slices_df.where("slice = 'day'"), "events", "users", "repos"
    ) == [(1000, 1000, 500)]
    assert (2 * len(rows), len(rows) // 50) in collect_shuffle_metrics(slices_df)
