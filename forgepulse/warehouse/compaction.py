"""Compact the small files that repeated appends create in a table's partitions."""

import itertools
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from forgepulse.operators.rows import create_literal_table
from forgepulse.warehouse.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Below this size, writing a partition twice in a batch is cheaper than a separate statement.
WRITE_ONCE_BYTES = 512 * 1024


def file_inventory(table: Table) -> DataFrame:
    """Return the number of data `files` and their total `bytes` per `partition`."""
    partitions = table.files().groupBy("partition")
    return partitions.agg(
        F.count("*").cast("int").alias("files"), F.sum("bytes").alias("bytes")
    )


def find_fragmented_partitions(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[Row]:
    """Return inventory rows for partitions with at least twice their `needed` file count."""
    inventory = file_inventory(table).withColumn(
        "needed", F.ceil(F.col("bytes") / target_bytes)
    )
    return sorted(inventory.where(F.col("files") >= 2 * F.col("needed")).collect())


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, partitions_per_job: int = 500
) -> set[str]:
    """Rewrite the fragmented partitions into files of about `target_bytes`; return their names.

    Rows are unchanged, and an interruption causes no data loss. Merged files compress better, which
    can lower the target file count, so passes repeat until no fragmented partitions remain. Raises
    RuntimeError if a pass makes no progress on a partition, e.g. due to a records-per-file limit.
    """
    table.recover_partitions()
    rewritten = {}
    while inventory := find_fragmented_partitions(table, target_bytes):
        target_counts = {row.partition: row.needed for row in inventory}
        still_fragmented = sorted(target_counts.keys() & rewritten.keys())
        if stalled := [
            name for name in still_fragmented if target_counts[name] >= rewritten[name]
        ]:
            raise RuntimeError(
                f"{len(stalled)} partitions of {table.name}, such as {stalled[0]}, are as fragmented "
                "as before; is spark.sql.files.maxRecordsPerFile set?"
            )
        for job, is_large in _plan_compaction_jobs(inventory, partitions_per_job):
            repartition = partial(_repartition_by_output_file, table, job)
            table.replace_partitions(
                table.read(job), arrange=repartition, write_once=is_large
            )
        rewritten |= target_counts
    return set(rewritten)


def _plan_compaction_jobs(
    inventory: list[Row], partitions_per_job: int
) -> Iterator[tuple[dict[str, int], bool]]:
    """Yield each job's target file counts by partition, and whether its partitions are large."""
    for is_large in (True, False):
        rows = (row for row in inventory if (row.bytes >= WRITE_ONCE_BYTES) == is_large)
        for job in itertools.batched(rows, partitions_per_job):
            yield {row.partition: row.needed for row in job}, is_large


def _repartition_by_output_file(
    table: Table, files: dict[str, int], rows: DataFrame
) -> DataFrame:
    """Repartition to one task per output file, hashing each partition's rows across its files."""
    task_offsets = itertools.accumulate(files.values(), initial=0)
    tasks = create_literal_table(
        table.spark,
        zip(files, files.values(), task_offsets),
        "_partition string, _files int, _first_task int",
    )
    file_index = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_files").cast(
        "int"
    )
    return (
        rows.join(F.broadcast(tasks), table.partition_name == F.col("_partition"))
        .withColumn("_task", F.col("_first_task") + file_index)
        .repartitionById(sum(files.values()), "_task")
        .select(*rows.columns)
    )
