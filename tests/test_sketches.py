"""Tests that sketch estimates match exact results within their stated error bounds."""

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forgepulse.sketches import queries
from forgepulse.sketches.active_counts import (
    estimate_active_counts,
    refresh_daily_sketches,
)
from forgepulse.sketches.distributions import heavy_hitters
from forgepulse.warehouse.activity import with_event_date
from tests.builders import JAN_2, JAN_3, make_activity, utc_timestamp, collect_sorted
from tests.compare import run_sql, shared_data_dir


@pytest.fixture(params=["shared", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    if request.param == "shared":
        return shared_data_dir("sf0.1")
    return request.getfixturevalue(request.param)


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_active_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT
            grain,
            CASE WHEN grain <> 'all' THEN CAST(date_trunc(grain, created_at) AS DATE) END,
            count(*), count(DISTINCT user_name), count(DISTINCT repo_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM activity_history)
        WHERE created_at IS NOT NULL
        GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2:] for row in query_exact_rows(sql, data_dir)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(queries.approx_active_counts(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    for period, (event_count, *distinct_counts) in exact_counts.items():
        assert estimates[period][0] == event_count
        assert estimates[period][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_refreshed_sketches_count_late_events_once(spark, database):
    late_events = [{"user_name": name, "source_date": JAN_3} for name in ("ann", "")]
    df = with_event_date(
        make_activity(
            spark, {"user_name": "ann"}, *late_events, created_at=utc_timestamp("01-02")
        )
    )
    for day in (JAN_2, JAN_3, JAN_3):
        refresh_daily_sketches(
            df.where(F.col("source_date") <= day), f"{database}.sketches", day
        )
    assert collect_sorted(
        estimate_active_counts(spark.table(f"{database}.sketches"))
    ) == [(3, 2, 0)]


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = """
        SELECT CAST(date_trunc('week', created_at) AS DATE), list_sort(list(count_commits))
        FROM activity_history
        WHERE type = 'PushEvent' AND created_at IS NOT NULL
        GROUP BY ALL
    """
    sizes_by_week = dict(query_exact_rows(sql, data_dir))
    quantiles = collect_sorted(queries.approx_push_size_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(sizes_by_week)
    for week, percentile, pushes, commits in quantiles:
        assert pushes == len(sizes_by_week[week]) and commits in sizes_by_week[week]
        assert (
            bisect.bisect_left(sizes_by_week[week], commits)
            <= (percentile + 0.1) / 100 * pushes + 1
        )
        assert (
            bisect.bisect_right(sizes_by_week[week], commits)
            >= (percentile - 0.1) / 100 * pushes - 1
        )


def assert_heavy_hitters(estimates: dict, exact_counts: Counter):
    total = exact_counts.total()
    assert {
        value for value, n in exact_counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_heavy_hitters(spark, data_dir):
    results = collect_sorted(queries.approx_heavy_hitters(spark, data_dir))
    for dimension, column in (("user", "user_name"), ("repo", "repo_id")):
        sql = f"SELECT CAST({column} AS VARCHAR) FROM activity_history WHERE {column} IS NOT NULL"
        estimates = {
            value: n
            for row_dimension, value, n in results
            if row_dimension == dimension
        }
        assert_heavy_hitters(
            estimates, Counter(value for (value,) in query_exact_rows(sql, data_dir))
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n = F.col("id")
    repo_id = (
        F.when(n % 3 == 0, -1)
        .when(n % 300 == 1, -2)
        .when(n % 1200 == 2, -3)
        .otherwise(n)
    )
    df = spark.range(0, 300_000, numPartitions=4).select(
        repo_id.alias("repo_id"), F.lit(None).cast("string").alias("user_name")
    )
    exact_counts = Counter(str(value) for value in df.toArrow()["repo_id"].to_pylist())
    assert_heavy_hitters(
        dict(collect_sorted(heavy_hitters(df), "value", "events")), exact_counts
    )
