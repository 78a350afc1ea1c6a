"""Incremental model builds that skip source dates unchanged since the last build.

Data files are immutable and only added or replaced under new names, so a day's file names identify
its content regardless of which job wrote them. The model is partitioned by `source_date` and
`day_version`. The version's low bits hash those file names, and its high bits hash the model's SQL
and the day's latest load journal entry. A day is up to date if and only if that partition exists.
"""

import datetime as dt
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.rows import create_literal_table
from forgepulse.plans.journal import LoadJournal
from forgepulse.warehouse.activity import day_of
from forgepulse.warehouse.catalog import Check, claim_as_derived, save_table
from forgepulse.warehouse.table import Table

PARTITION_COLUMNS = ("source_date", "day_version")
VERSION_HALF_RANGE = 2**31


def rebuild_by_lake_day(
    source: Table,
    target_name: str,
    transform: Callable[[DataFrame], DataFrame],
    definition: str,
    check: Check,
    trust_journal: bool = False,
) -> DataFrame:
    """Incrementally refresh `target_name` to match `transform` over all of `source`, and return it.

    `transform` must preserve `source_date` and process each source date independently. A change to
    `definition` since the last build triggers a full refresh. `check` validates the complete new
    version before any of it is committed. With `trust_journal`, file listing is skipped for days
    with no new journal entry, so writes that bypass the library's jobs are not detected.
    """
    if source.partition_by[:1] != ["source_date"]:
        raise ValueError(f"{source.name} is not partitioned by lake day")
    spark = source.spark
    claim_as_derived(spark, target_name)
    schema_df = transform(source.read()).withColumn(
        "day_version", F.lit(0).cast("bigint")
    )
    target = Table.for_rows(schema_df, target_name, *PARTITION_COLUMNS)
    existing_partitions = target.partitions()
    versions = _compute_day_versions(
        source, definition, existing_partitions if trust_journal else set()
    )
    expected_partitions = {
        f"source_date={day}/day_version={version}": day
        for day, version in versions.items()
    }
    unchanged_partitions = existing_partitions & expected_partitions.keys()

    pending_versions = [
        (day, versions[day])
        for partition, day in expected_partitions.items()
        if partition not in unchanged_partitions
    ]
    versions_df = F.broadcast(
        create_literal_table(
            spark, pending_versions, "source_date date, day_version bigint"
        )
    )
    updates_df = transform(
        source.read().where(F.col("source_date").isin(list(dict(pending_versions))))
    )
    updates_df = updates_df.join(versions_df, "source_date")
    if not unchanged_partitions:
        # No partitions can be reused, so recreate the table in case its schema has changed.
        save_table(updates_df, target_name, PARTITION_COLUMNS, check)
    elif existing_partitions != expected_partitions.keys():
        target.replace_partitions(
            updates_df,
            existing_partitions - unchanged_partitions,
            check=lambda new_df: check(
                new_df.unionByName(target.read(unchanged_partitions))
            ),
        )
    else:
        check(target.read())
    return spark.table(target_name).select(*schema_df.columns).drop("day_version")


def _compute_day_versions(
    source: Table, definition: str, trusted_partitions: set[str]
) -> dict[dt.date, int]:
    attempts = LoadJournal(source).attempts()

    def hash_metadata(day: dt.date) -> int:
        return zlib.crc32(f"{attempts.get(day)} {definition}".encode())

    built_versions = {
        day_of(partition): int(partition.rpartition("=")[2])
        for partition in trusted_partitions
    }
    folders = {
        day_of(name): name
        for name in source.location.names()
        if name.startswith("source_date=")
    }
    versions = {
        day: built_versions[day]
        for day in folders
        if built_versions.get(day, -1) // VERSION_HALF_RANGE == hash_metadata(day)
    }
    files_df = source.files(
        [folder for day, folder in folders.items() if day not in versions]
    )
    files_by_day = files_df.groupBy(F.substring_index("partition", "/", 1))
    for folder, paths_hash in files_by_day.agg(F.bit_xor(F.xxhash64("path"))).collect():
        versions[day_of(folder)] = (
            hash_metadata(day_of(folder)) * VERSION_HALF_RANGE
            + paths_hash % VERSION_HALF_RANGE
        )
    return versions
