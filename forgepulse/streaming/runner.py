"""Helpers for starting streaming queries and writing their output to tables."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgepulse.session import session_settings
from forgepulse.storage import Location, cached
from forgepulse.warehouse.keyed import KeyedTable
from forgepulse.warehouse.table import Table

# Without watermarks, state is never evicted, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointMismatchError(ValueError):
    """A stream was started on a table that a stream with another checkpoint has written."""


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query, applying any STATE_SETTINGS not already configured in the session."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    unset = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, unset):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
    owning: Table | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each cached micro-batch and its id.

    An uncommitted batch is replayed on restart, so `write_batch` must be idempotent. A new
    checkpoint resets batch ids and aggregation state. Pass a table that depends on them as
    `owning`: it is marked with the query id, and any other query is rejected.
    """
    spark = df.sparkSession
    owner_dir = owning and owning.location / "_stream"

    def read_query_id() -> str | None:
        metadata = Location(spark, checkpoint) / "metadata"
        return json.loads(metadata.read_text())["id"] if metadata.exists() else None

    if owner_dir and set(owner_dir.names()) - {read_query_id()}:
        raise CheckpointMismatchError(
            f"{owning.name} was not written from {checkpoint}; use its checkpoint or a new table"
        )

    def write_cached(batch: DataFrame, batch_id: int) -> None:
        if owner_dir and not owner_dir.names():
            (owner_dir / read_query_id()).write_text("")
        with cached(batch):
            write_batch(batch, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_cached)
    return start(spark, writer, checkpoint, every)


def upsert_stream(
    totals: DataFrame, table: KeyedTable, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregate into `table` as they change."""

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # Force evaluation on replay: Spark only commits state when the rows are computed.
            changes.count()
        table.upsert(changes, batch_id)

    return for_each_batch(
        totals, upsert_batch, checkpoint, every, "update", owning=table.log
    )
