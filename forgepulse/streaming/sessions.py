"""Sessionize the event stream, allowing late events to extend or merge sessions."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.functions.events import count_commits
from forgepulse.functions.times import add_seconds, utc_date
from forgepulse.operators.rows import filter_not_null, create_literal_table
from forgepulse.operators.sessions import (
    SESSION_GAP,
    span_merge_aggregates,
    number_sessions,
    aggregate_slot_spans,
)
from forgepulse.storage import cached
from forgepulse.streaming.runner import for_each_batch
from forgepulse.warehouse.keyed import KeyedTable

SESSION_SCHEMA = """
    actor_id bigint, started_at timestamp, ended_at timestamp, events bigint, commits bigint,
    start_date date, end_date date
"""


def user_sessions(
    events: DataFrame,
    name: str,
    checkpoint: str,
    every: str | None = None,
    gap_seconds: int = SESSION_GAP,
) -> StreamingQuery:
    """Maintain one row per actor session, including open sessions.

    Spark's session windows close on a watermark and drop late events, so the target table is used
    as state instead. Each batch is merged with its actors' existing sessions on the dates within
    `gap_seconds` of its events. Only changed sessions are written.
    """
    empty_df = create_literal_table(events.sparkSession, [], SESSION_SCHEMA)
    table = KeyedTable(
        empty_df, name, ["actor_id", "started_at"], ["start_date", "end_date"]
    )
    activity = events.select(
        F.col("actor.id").alias("actor_id"),
        "created_at",
        count_commits(F.col("payload")).alias("count_commits"),
    )
    merge = partial(_merge_batch, table, gap_seconds)
    activity = filter_not_null(activity, "actor_id", "created_at")
    return for_each_batch(activity, merge, checkpoint, every, owning=table.log)


def _merge_batch(
    table: KeyedTable, gap_seconds: int, batch: DataFrame, batch_id: int
) -> None:
    bounds = [
        utc_date(add_seconds("created_at", offset))
        for offset in (-gap_seconds, gap_seconds)
    ]
    days = [
        row[0]
        for row in batch.select(F.explode(F.sequence(*bounds))).distinct().collect()
    ]
    if not days or table.has_version(batch_id):
        return
    overlaps = F.exists(
        F.lit(days), lambda day: day.between(F.col("start_date"), F.col("end_date"))
    )
    existing = table.matching(batch.select("actor_id").distinct(), overlaps)
    incoming = aggregate_slot_spans(batch, ["actor_id"], gap_seconds)
    spans = existing.unionByName(incoming, allowMissingColumns=True)

    keys = ["actor_id", "session_no"]
    is_new = F.col("start_date").isNull()
    numbered = number_sessions(spans, ["actor_id"], gap_seconds)
    numbered = numbered.withColumn(
        "changed", F.bool_or(is_new).over(Window.partitionBy(*keys))
    )
    with cached(numbered.where("changed")) as changed:
        merged = changed.groupBy(*keys).agg(*span_merge_aggregates())
        dates = {"start_date": utc_date("started_at"), "end_date": utc_date("ended_at")}
        table.upsert(
            merged.withColumns(dates), batch_id, deleted=changed.where(~is_new)
        )
