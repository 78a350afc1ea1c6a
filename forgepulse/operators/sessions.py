"""Sessionization: grouping activity spans into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import MINUTE, add_seconds, period_number
from forgepulse.operators import measures

SESSION_GAP = 30 * MINUTE


def span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple spans into one."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *measures.sums("events", "commits"),
    ]


def aggregate_slot_spans(
    activity: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Pre-aggregate activity into one span per key and time slot of `gap_seconds`.

    A slot is too short to contain a session gap, so its events all belong to one session. Even for
    a hot key, the output row count is bounded by the number of slots.
    """
    slots = activity.groupBy(
        *keys, period_number("created_at", gap_seconds).alias("slot")
    )
    return slots.agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        measures.events(),
        measures.commits(),
    ).drop("slot")


def number_sessions(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a 1-based, chronological `session_no` to spans from `started_at` to `ended_at`.

    Spans may overlap. A span begins a new session if it starts more than `gap_seconds` after all
    earlier spans with the same key have ended.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= add_seconds(max_previous_end, gap_seconds)
    flagged = spans.withColumn("session_no", F.when(is_same_session, 0).otherwise(1))
    return flagged.withColumn(
        "session_no", F.sum("session_no").over(window).cast("int")
    )
