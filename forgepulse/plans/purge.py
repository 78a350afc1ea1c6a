"""Purge events marked as non-public from the lake and the activity table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators import measures
from forgepulse.operators.flatten import flatten_lines
from forgepulse.plans.journal import LoadJournal
from forgepulse.sources.file_tasks import for_each_file, lines_containing, remove_lines
from forgepulse.sources.lake import all_day_folders, lake_day, read_lines
from forgepulse.sources.landing import list_lake
from forgepulse.storage import Location, WorkFolder, materialize
from forgepulse.warehouse.activity import day_of
from forgepulse.warehouse.table import Table

log = logging.getLogger(__name__)


class UnpurgedFiles(Exception):
    """Raised when some lake files are corrupt archives and may still contain private events."""


def purge_private_events(lake: str, table: Table) -> DataFrame:
    """Delete all lines and rows where `public` is false; return `removed` counts per store and day.

    The lake is purged first, so a reload after an interruption cannot restore deleted rows. Only
    files and partitions with private events are rewritten, and an interrupted purge can be rerun.
    Refetching a day from the source does restore its events, and derived tables keep them until
    rebuilt. Unreadable lake files are reported in an UnpurgedFiles after the rest is purged.
    """
    files_df = _purge_lake(table.spark, lake)
    table_counts_df = _purge_table(table)
    if corrupt_files := files_df.where("damaged").select("file_path").collect():
        raise UnpurgedFiles(
            f"repair or delete {', '.join(path for (path,) in sorted(corrupt_files))}"
        )
    files_by_day = files_df.groupBy(lake_day("file_path").alias("source_date"))
    lake_counts_df = files_by_day.agg(*measures.sums("removed"))
    return _with_store_column(lake_counts_df, "lake").union(
        _with_store_column(table_counts_df, "table")
    )


def build_purge_report(removed_df: DataFrame, lake: str, table: Table) -> DataFrame:
    """Join a purge's `removed` counts to the `kept` counts obtained by re-reading each store."""
    lines_df = read_lines(table.spark, all_day_folders(lake))
    retained_count = F.count("*").alias("kept")
    text_bytes = F.sum(F.octet_length("line")).alias("text_bytes")
    commits_df = (
        flatten_lines(lines_df, "source_date")
        .groupBy("source_date")
        .agg(measures.commits())
    )
    sizes_df = lines_df.groupBy("source_date").agg(retained_count, text_bytes)
    lake_stats_df = sizes_df.join(commits_df, "source_date", "left")
    table_stats_df = (
        table.read().groupBy("source_date").agg(retained_count, measures.commits())
    )
    retained_df = _with_store_column(table_stats_df, "table").unionByName(
        _with_store_column(lake_stats_df, "lake"), True
    )
    report_df = removed_df.join(retained_df, ["store", "source_date"], "left").fillna(0)
    return report_df.withColumn(
        "text_bytes", F.when(F.col("store") == "lake", F.col("text_bytes"))
    )


def _purge_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Purge all lake files, including duplicate and temporary files that loads ignore.

    Lines are matched by digest rather than line number, so tasks are safe to retry.
    """
    root = Location(spark, lake)
    paths_df = materialize(list_lake(spark, lake).select("file_path"))
    candidates_df = for_each_file(
        paths_df,
        partial(lines_containing, root.uri, b"false"),
        "file_path string, line binary",
    )
    # A null line indicates a file that could not be fully read.
    line = F.coalesce(F.col("line").cast("string"), F.lit("{}"))
    candidates_df = candidates_df.withColumns(
        {"line": line, "digest": F.sha2("line", 256)}
    )
    private_digest = F.when(~F.col("public"), F.col("digest"))
    file_stats_df = (
        flatten_lines(candidates_df, "file_path", "digest")
        .groupBy("file_path")
        .agg(
            F.count(private_digest).alias("removed"),
            F.collect_set(private_digest).alias("digests"),
            F.bool_or(F.isnull("digest")).alias("damaged"),
        )
    )
    files_df = materialize(
        paths_df.join(file_stats_df, "file_path", "left").fillna({"removed": 0})
    )
    affected_files_df = files_df.where("removed > 0 AND NOT damaged").select(
        "file_path", "digests"
    )
    if not affected_files_df.isEmpty():
        staging = WorkFolder(root, "_purging")
        try:
            rewrite_file = partial(remove_lines, root.uri, staging.uri)
            for_each_file(affected_files_df, rewrite_file, "path string").count()
        finally:
            staging.remove()
    return files_df


def _purge_table(table: Table) -> DataFrame:
    table.recover_partitions()
    is_private = F.col("public").eqNullSafe(False)
    counts_df = (
        table.read()
        .groupBy(*table.partition_by)
        .agg(F.count_if(is_private).alias("removed"))
    )
    counts_df = materialize(counts_df)
    if affected_partitions := table.partitions_of(counts_df.where("removed > 0")):
        LoadJournal(table).note_change(map(day_of, affected_partitions))
        table.replace_partitions(
            table.read(affected_partitions).where(~is_private),
            replacing=affected_partitions,
        )
    for folder in table.abandoned_work():
        log.warning(
            "%s was left by a killed job and may hold private events; delete it", folder
        )
    return counts_df.groupBy("source_date").agg(*measures.sums("removed"))


def _with_store_column(df: DataFrame, store: str) -> DataFrame:
    return df.select(F.lit(store).alias("store"), "*")
