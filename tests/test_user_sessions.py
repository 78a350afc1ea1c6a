"""Test that sessionization keeps task size bounded with many users."""

import pytest

from forgepulse.reports.users import user_sessions
from forgepulse.session import session_settings
from tests.builders import make_activity, utc_timestamp, collect_sorted
from tests.shuffles import collect_shuffle_metrics


@pytest.mark.parametrize("rows_per_key", ["3", "1000"])
def test_shuffle_partition_count_scales_with_event_count(spark, rows_per_key):
    users = sorted(f"user{n}" for n in range(250))
    timestamps = [
        utc_timestamp(f"01-02 {time}") for time in ("09:00", "09:30", "12:00", "12:30")
    ]
    rows = [
        {"user_name": user, "created_at": ts} for user in users for ts in timestamps
    ]
    settings = {
        "spark.forgepulse.rowsPerTask": "50",
        "spark.forgepulse.rowsPerKey": rows_per_key,
    }
    with session_settings(spark, settings):
        sessions_df = user_sessions(make_activity(spark, *rows, repo_id=1))
    expected_spans = [(1, *timestamps[:2]), (2, *timestamps[2:])]
    assert collect_sorted(sessions_df) == [
        (user, *span, 2, 0, 1) for user in users for span in expected_spans
    ]
    assert max(collect_shuffle_metrics(sessions_df)).partitions == len(rows) // 50
