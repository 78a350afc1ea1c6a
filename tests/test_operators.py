"""Tests comparing general-purpose operators with their plain Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forgepulse.operators.rows import create_literal_table, with_position
from forgepulse.operators.skew import (
    HotKeys,
    lookup_join,
    apply_bloom_filter,
    skew_join,
)
from forgepulse.operators.timeline import (
    greatest_before,
    min_following,
    running_total,
    scan_timeline,
)
from forgepulse.reports.summary import activity_summary
from forgepulse.session import session_settings
from tests.builders import make_activity, utc_timestamp, collect_sorted


@pytest.fixture
def skewed(spark):
    keys = [1] * 60 + [None] * 20 + [2, 3, 4]
    return create_literal_table(
        spark, [(key, n) for n, key in enumerate(keys)], "key int, n int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, salted, how):
    lookup_df = create_literal_table(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, tag string"
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted(expected_df)


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        skew_join(skewed, skewed, ["key"], "full")


def test_only_hot_keys_are_salted(skewed, salted):
    hot_keys = HotKeys(skewed, ["key"])
    assert (
        hot_keys.scatter(skewed)
        .groupBy(*hot_keys.salted_keys)
        .count()
        .where("count >= 10")
        .isEmpty()
    )
    assert hot_keys.replicate(skewed.where("key > 1")).count() == 3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select(F.nullif("id", F.lit(0)).alias("key"))
    lookup_df = df.where("key IS NULL OR key < 1000")
    filtered_df = apply_bloom_filter(df, lookup_df, ["key"])
    assert lookup_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 1010


def test_timeline_scans_match_per_key_window_functions(spark):
    rng = random.Random(0)
    points = [(rng.randrange(3), 1200 * rng.randrange(-20, 20), n) for n in range(90)]
    df = create_literal_table(spark, points, "key int, second bigint, n int")
    df = df.withColumn("time", F.timestamp_seconds("second"))
    window = Window.partitionBy("key").orderBy("second")
    expected_df = df.withColumns(
        {
            "before": F.max("n").over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "onward": F.min("n").over(
                window.rangeBetween(0, Window.unboundedFollowing)
            ),
            "total": F.sum("n").over(window),
        }
    )
    actual_df = scan_timeline(
        df,
        ["key"],
        "time",
        before=greatest_before("n"),
        onward=min_following("n", inclusive=True),
        total=running_total("n"),
    )
    assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


def test_positions_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(
            spark.range(0, 500, numPartitions=4), [F.desc("id")]
        )
    assert collect_sorted(numbered_df) == [(n, 499 - n) for n in range(500)]


def test_summary_accepts_any_combination_of_supported_dimensions(spark):
    activity_df = make_activity(
        spark,
        {
            "created_at": utc_timestamp("01-02"),
            "repo_id": 1,
            "count_commits": 2,
            "org_exists": True,
        },
        {"created_at": utc_timestamp("01-09"), "repo_id": 2},
        user_name="ann",
    )
    assert collect_sorted(activity_summary(activity_df, [])) == [(2, 2, 1, 2, 1)]
    by_weekday_and_user = activity_summary(activity_df, ["weekday", "user_name"])
    assert collect_sorted(by_weekday_and_user) == [("Friday", "ann", 2, 2, 1, 2, 1)]
    with pytest.raises(ValueError):
        activity_summary(activity_df, ["repo_name"])
