"""Streaming ingestion of activity rows, by incremental file load or event deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgepulse import schemas
from forgepulse.operators.flatten import flatten_events, flatten_lines, parse_events
from forgepulse.operators.rows import filter_not_null, create_literal_table
from forgepulse.plans.journal import LoadJournal
from forgepulse.plans.loads import reload_day
from forgepulse.sources.lake import stream_lines
from forgepulse.streaming.runner import for_each_batch
from forgepulse.warehouse.activity import with_event_date
from forgepulse.warehouse.table import Table

# About three months of hourly files, so that a large backlog is committed incrementally.
FILES_PER_BATCH = 2000


def stream_events(
    spark: SparkSession, lake: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream nested events from the lake, each with the date and hour of its source file."""
    lines = stream_lines(spark, lake, files_per_batch)
    return parse_events(lines).drop("file_name", "line", "readable")


def load_new_files(
    lake: str,
    table: Table,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each new lake file to the activity table exactly once.

    Each micro-batch is committed together with its journal entries, and files already in the
    journal are skipped. This prevents duplicates after a replay, a new checkpoint or a batch
    load between runs. Days with an interrupted batch load are reloaded first.
    """
    journal = LoadJournal(table)
    file_keys = ["source_date", "file_name"]

    def append_batch(batch: DataFrame, _: int) -> None:
        batch_files = set(map(tuple, batch.select(*file_keys).distinct().collect()))
        days = {day for day, _ in batch_files}
        for day in sorted(days & journal.unfinished_days()):
            reload_day(lake, table, day)
        if new_files := batch_files - journal.loaded_files(days):
            files = create_literal_table(
                batch.sparkSession, new_files, "source_date date, file_name string"
            )
            new_rows = batch.join(F.broadcast(files), file_keys, "semi")
            table.append_whole(with_event_date(new_rows), journal.receipts(new_files))

    activity = flatten_lines(
        stream_lines(table.spark, lake, files_per_batch), *file_keys
    )
    return for_each_batch(activity, append_batch, checkpoint, every)


def deduplicate_events(
    events: DataFrame, name: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write deduplicated activity rows with a non-null id, however late duplicates arrive.

    Deduplicates against the target table, since streaming state would be a second copy of it.
    Duplicates share an event date, so each batch is checked only against its own date partitions.
    """
    table = Table(
        events.sparkSession,
        name,
        f"{schemas.ACTIVITY}, event_date date",
        ["event_date"],
    )
    activity = with_event_date(flatten_events(filter_not_null(events, "id")))
    return for_each_batch(
        activity, lambda batch, _: table.append_missing(batch), checkpoint, every
    )
