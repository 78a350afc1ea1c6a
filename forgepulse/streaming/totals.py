"""Running aggregates over the event stream, each persisted to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.functions.times import (
    HOUR,
    add_seconds,
    at_hour,
    hour_start,
    utc_date,
    utc_month,
)
from forgepulse.operators import measures
from forgepulse.operators.flatten import flatten_events
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.skew import lookup_join
from forgepulse.schemas import CONTRIBUTION_TYPES, FORK, STAR
from forgepulse.storage import cached, materialize
from forgepulse.streaming.runner import for_each_batch, upsert_stream
from forgepulse.warehouse.keyed import KeyedTable
from forgepulse.warehouse.table import Table

# Maximum repositories per batch for which the history lookup uses predicate pushdown.
LISTED_REPOS = 1000


def hourly_activity(
    events: DataFrame, name: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Count events, commits and late events (from later files) per event hour and type."""
    is_late = at_hour("source_date", F.col("source_hour")) > F.col("hour_start")
    totals = (
        flatten_events(
            filter_not_null(events, "created_at"), "source_date", "source_hour"
        )
        .withColumn("hour_start", hour_start("created_at"))
        .groupBy("hour_start", "type")
        .agg(
            measures.events(),
            measures.commits(),
            F.count_if(is_late).alias("late_events"),
        )
        .withColumn("month", utc_month("hour_start"))
    )
    table = KeyedTable(totals, name, ["hour_start", "type"], ["month"])
    return upsert_stream(totals, table, checkpoint, every)


def repo_totals(
    events: DataFrame, name: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain event, commit, star and fork counts and the latest event time per repository."""
    totals = (
        filter_not_null(flatten_events(events), "repo_id")
        .groupBy("repo_id")
        .agg(
            measures.events(),
            measures.commits(),
            F.count_if(F.col("type") == STAR).alias("stars"),
            F.count_if(F.col("type") == FORK).alias("forks"),
            F.max("created_at").alias("last_event_at"),
        )
    )
    return upsert_stream(
        totals, KeyedTable(totals, name, ["repo_id"]), checkpoint, every
    )


def star_bursts(
    events: DataFrame,
    name: str,
    checkpoint: str,
    every: str | None = None,
    window_hours: int = 6,
    min_stars: int = 5,
) -> StreamingQuery:
    """Write an alert for each sliding window in which a repository gains at least `min_stars`.

    Windows start on the hour. Counts only increase, so an alert may be late or updated, but is
    never retracted. The query is stateless: each batch appends its star counts per repository and
    hour to `<name>_hours`, then recomputes the affected windows from only their day partitions.
    """
    stars = filter_not_null(flatten_events(events), "repo_id", "created_at").where(
        F.col("type") == STAR
    )
    stars = stars.select(
        "repo_id",
        hour_start("created_at").alias("hour"),
        utc_date("created_at").alias("day"),
    )
    keys = ["repo_id", "window_start"]

    def count_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(*stars.columns).agg(F.count("*").alias("stars"))

    def explode_windows(df: DataFrame) -> DataFrame:
        starts = [add_seconds("hour", -offset * HOUR) for offset in range(window_hours)]
        return df.withColumn("window_start", F.explode(F.array(*starts)))

    def detect_bursts(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy(*keys)
            .agg(*measures.sums("stars"))
            .select(
                *keys,
                add_seconds("window_start", window_hours * HOUR).alias("window_end"),
                "stars",
                utc_month("window_start").alias("month"),
            )
            .where(F.col("stars") >= min_stars)
        )

    hourly_table = Table.for_rows(count_by_hour(stars), f"{name}_hours", "day")
    alerts = KeyedTable(
        detect_bursts(explode_windows(hourly_table.read())), name, keys, ["month"]
    )

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        if not hourly_table.has_receipt(commit_marker := f"_batches/{batch_id}"):
            hourly_table.append_whole(count_by_hour(batch), {commit_marker: ""})
        bounds = [
            utc_date(add_seconds("hour", sign * (window_hours - 1) * HOUR))
            for sign in (-1, 1)
        ]
        days = [
            day
            for (day,) in batch.select(F.explode(F.sequence(*bounds)))
            .distinct()
            .collect()
        ]
        counts = explode_windows(hourly_table.read().where(F.col("day").isin(days)))
        affected = lookup_join(
            counts, explode_windows(batch).select(*keys).distinct(), keys, "semi"
        )
        alerts.upsert(detect_bursts(affected), batch_id)

    return for_each_batch(stars, upsert_alerts, checkpoint, every, owning=hourly_table)


def new_contributors(
    events: DataFrame,
    history: DataFrame,
    name: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track users who push or send pull requests to a repository but never did in `history`.

    The target table is the only state, so returning contributors are not tracked. At startup, the
    history is reduced to sorted, distinct (repository, user) pairs. A small batch reads only the
    Parquet pages for its repositories; a large batch scans all pairs but shuffles few of them.
    """
    keys = ["repo_id", "user_name"]
    known = materialize(
        _filter_contributions(history).select(*keys).distinct().orderBy(*keys)
    )
    contributions = _filter_contributions(flatten_events(events)).select(
        *keys,
        F.col("created_at").alias("first_at"),
        F.lit(1).cast("bigint").alias("contributions"),
    )
    table = KeyedTable(contributions, name, keys)

    def aggregate_contributions(df: DataFrame) -> DataFrame:
        first_at = F.min("first_at").alias("first_at")
        return df.groupBy(*keys).agg(first_at, *measures.sums("contributions"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        repos = [
            repo
            for (repo,) in batch.select("repo_id").distinct().take(LISTED_REPOS + 1)
        ]
        lookup = (
            known.where(F.col("repo_id").isin(repos))
            if len(repos) <= LISTED_REPOS
            else known
        )
        returning = lookup_join(lookup, batch.select(*keys).distinct(), keys, "semi")
        with cached(
            aggregate_contributions(batch).join(returning, keys, "anti")
        ) as new_totals:
            existing = table.matching(new_totals.select(*keys))
            table.upsert(
                aggregate_contributions(new_totals.unionByName(existing)), batch_id
            )

    return for_each_batch(
        contributions, upsert_batch, checkpoint, every, owning=table.log
    )


def _filter_contributions(activity: DataFrame) -> DataFrame:
    valid_df = filter_not_null(activity, "repo_id", "user_name", "created_at")
    return valid_df.where(F.col("type").isin(*CONTRIBUTION_TYPES))
