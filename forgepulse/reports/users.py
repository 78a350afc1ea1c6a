"""User activity reports: retention, sessions, streaks and peak event rates.

A single bot account can produce a large share of all events. To limit skew, windows partitioned
by user alone run on weekly or daily rows, and finer-grained windows sub-partition the user's rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    period_number,
    utc_date,
    utc_week,
)
from forgepulse.operators import measures
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.sessions import (
    SESSION_GAP,
    span_merge_aggregates,
    number_sessions,
    aggregate_slot_spans,
)
from forgepulse.operators.skew import HotKeys, repartition_by_size


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first active week."""
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        filter_not_null(activity, "user_name", "created_at")
        .select("user_name", utc_week("created_at").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_name")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active_counts.withColumn("cohort_users", cohort_size).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )


def user_sessions(activity: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Return each user's sessions, numbered chronologically and split at gaps over `gap_seconds`.

    Users with too many rows for one task are salted by repository. Their overall activity spans
    are replicated to every salt bucket, so all buckets derive the same sessions and the partial
    counts, including distinct repositories, are additive. There are nearly as many spans and
    sessions as events, so the partition count scales with the event count.
    """
    events = filter_not_null(activity, "user_name", "created_at")
    hot_keys = HotKeys(events, ["user_name"])
    row_count = events.count()
    partitioned = repartition_by_size(
        events,
        row_count,
        "user_name",
        "repo_id",
        period_number("created_at", gap_seconds),
    )
    repo_spans = hot_keys.scatter(
        aggregate_slot_spans(partitioned, ["user_name", "repo_id"], gap_seconds),
        by=["repo_id"],
    )
    hot_user_spans = aggregate_slot_spans(
        hot_keys.only_hot(events), ["user_name"], gap_seconds
    ).drop("events", "commits")
    spans = repo_spans.unionByName(
        hot_keys.replicate(hot_user_spans), allowMissingColumns=True
    )
    partial_sessions = (
        number_sessions(
            repartition_by_size(spans, row_count, *hot_keys.salted_keys),
            hot_keys.salted_keys,
            gap_seconds,
        )
        .groupBy(*hot_keys.salted_keys, "session_no")
        .agg(*span_merge_aggregates(), measures.repos())
    )
    if hot_keys.salted_keys == ["user_name"]:
        return partial_sessions
    return (
        repartition_by_size(partial_sessions, row_count, "user_name", "session_no")
        .groupBy("user_name", "session_no")
        .agg(*span_merge_aggregates(), *measures.sums("repos"))
    )


def contribution_streaks(activity: DataFrame) -> DataFrame:
    """Return each user's commit day count, streak count and longest streak (earliest on ties)."""
    row_number = F.row_number().over(Window.partitionBy("user_name").orderBy("day"))
    streaks = (
        filter_not_null(activity, "user_name", "created_at")
        .where(F.col("count_commits") > 0)
        .select("user_name", utc_date("created_at").alias("day"))
        .distinct()
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("streak", F.unix_date("day") - row_number)
        .groupBy("user_name", "streak")
        .agg(F.count("*").cast("int").alias("days"), F.min("day").alias("start"))
    )
    user_stats = streaks.groupBy("user_name").agg(
        F.sum("days").cast("int").alias("commit_days"),
        F.count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min(F.struct(-F.col("days"), "start"))["start"].alias("longest_start"),
    )
    return user_stats.withColumn(
        "longest_end", F.date_add("longest_start", F.col("longest_days") - 1)
    )


def peak_user_rates(activity: DataFrame, span_seconds: int = HOUR) -> DataFrame:
    """Return each user's peak distinct event count in a sliding window, and when it first occurred.

    Time is divided into blocks of `span_seconds`, the window length. The count at a timestamp is
    the previous block's total, plus events that entered the window, minus events that left it
    since the current block began. This needs only a running sum over two blocks' rows, whereas a
    sliding frame would take quadratic time for a high-volume account.
    """
    counts_by_timestamp = (
        filter_not_null(activity, "id", "user_name", "created_at")
        .groupBy("user_name", "created_at")
        .agg(F.count_distinct("id").alias("events"))
    )

    def build_delta(block_offset: int, sign: int) -> Column:
        block = period_number("created_at", span_seconds) + block_offset
        return F.struct(block.alias("block"), (sign * F.col("events")).alias("change"))

    deltas = counts_by_timestamp.select(
        "user_name",
        "created_at",
        F.inline(F.array(build_delta(0, 1), build_delta(1, -1))),
    )
    running_window = Window.partitionBy("user_name", "block").orderBy(
        F.pmod(F.unix_micros("created_at"), F.lit(span_seconds * MICROS_PER_SECOND))
    )
    full_block_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_block_total = F.sum(F.greatest(-F.col("change"), F.lit(0))).over(
        full_block_window
    )
    return (
        deltas.withColumn(
            "recent", previous_block_total + F.sum("change").over(running_window)
        )
        .where(F.col("change") > 0)
        .groupBy("user_name")
        .agg(
            F.sum("change").alias("events"),
            F.max("recent").alias("peak_events"),
            F.min(F.struct(-F.col("recent"), "created_at"))["created_at"].alias(
                "peak_at"
            ),
        )
    )
