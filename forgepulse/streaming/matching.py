"""Match forks to subsequent pull requests, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse.functions.times import DAY, add_seconds, period_number, seconds_between
from forgepulse.operators.flatten import events_of_type
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.skew import HotKeys, lookup_join, get_shuffle_partitions
from forgepulse.schemas import FORK, PULL_REQUEST
from forgepulse.storage import cached, materialize, release_snapshots
from forgepulse.streaming.runner import for_each_batch
from forgepulse.warehouse.table import Table

KEY = ["actor_id", "repo_id"]
# Kept low because of join fan-out: a pull request can match every fork with the same key.
PULLS_PER_TASK = 500
MATCH_SCHEMA = """
    actor_id bigint, repo_id bigint, forked_at timestamp, opened_at timestamp,
    delay_seconds bigint, period bigint
"""


def fork_to_pull_request(
    events: DataFrame,
    name: str,
    checkpoint: str,
    every: str | None = None,
    within_seconds: int = 7 * DAY,
) -> StreamingQuery:
    """Match forks to pull requests opened up to `within_seconds` later, by actor and repository.

    A stream-stream join without a watermark would keep unbounded state for both sides. Instead,
    they are stored in `<name>_steps`, partitioned into periods of `within_seconds`. Each batch
    looks up its keys in its own and adjacent periods, and writes the matches to `name`.
    """
    steps = (
        filter_not_null(events_of_type(events, FORK, PULL_REQUEST), *KEY, "created_at")
        .where((F.col("type") == FORK) | (F.col("action") == "opened"))
        .select(*KEY, "type", "created_at")
        .withColumn("period", period_number("created_at", within_seconds))
    )
    steps_table = Table.for_rows(steps, f"{name}_steps", "period")
    matches_table = Table(events.sparkSession, name, MATCH_SCHEMA, ["period"])

    def match_batch(batch: DataFrame, _: int) -> None:
        # A replayed batch appends duplicate steps, which is safe: they yield the same matches.
        incoming = batch.distinct()
        steps_table.append(incoming)
        periods = [row.period for row in batch.select("period").distinct().collect()]
        in_range = steps_table.read().where(
            F.col("period").isin(
                [period + offset for period in periods for offset in (-1, 0, 1)]
            )
        )
        existing = lookup_join(in_range, incoming.select(*KEY), KEY, "semi")
        existing = existing.withColumn("is_new", F.lit(False))
        combined = existing.unionByName(incoming.withColumn("is_new", F.lit(True)))
        deduped = materialize(
            combined.groupBy(*steps.columns).agg(F.max("is_new").alias("is_new"))
        )
        with cached(find_new_matches(deduped, within_seconds)) as new_matches:
            matches_table.append_missing(new_matches)
        release_snapshots(deduped)

    return for_each_batch(steps, match_batch, checkpoint, every)


def find_new_matches(steps: DataFrame, within_seconds: int) -> DataFrame:
    """Return the matches where the fork, the pull request or both are flagged `is_new`.

    Including the period in the join key avoids pairing an active actor's forks with all of their
    pull requests. Remaining hot keys are salted.
    """
    forks = steps.where(F.col("type") == FORK).select(
        *KEY,
        F.col("created_at").alias("forked_at"),
        F.col("is_new").alias("new_fork"),
        F.explode(F.array("period", F.col("period") + 1)).alias("period"),
    )
    # Join existing forks only to new pull requests.
    is_new_values = F.when(F.col("new_fork"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    forks = forks.withColumn("is_new", F.explode(is_new_values))
    pulls = steps.where(F.col("type") == PULL_REQUEST).withColumnRenamed(
        "created_at", "opened_at"
    )
    hot_keys = HotKeys(pulls, [*KEY, "period", "is_new"], PULLS_PER_TASK)
    # Set the partition count explicitly, or AQE would coalesce based on the small input size.
    num_partitions = get_shuffle_partitions(steps.sparkSession)
    pulls = hot_keys.scatter(pulls).repartition(num_partitions, *hot_keys.salted_keys)
    forks = hot_keys.replicate(forks).repartition(num_partitions, *hot_keys.salted_keys)
    deadline = add_seconds("forked_at", within_seconds)
    return (
        pulls.join(forks.hint("merge"), hot_keys.salted_keys)
        .where(F.col("opened_at").between(F.col("forked_at"), deadline))
        .withColumn("delay_seconds", seconds_between("forked_at", "opened_at"))
    )
