"""Ingest hourly files into the lake, list them and verify their integrity.

The work runs on executors, one file or folder at a time. File contents never pass through
the driver.
"""

import datetime as dt
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.operators.rows import create_literal_table
from forgepulse.sources.file_tasks import (
    RefetchPolicy,
    for_each_file,
    land_file,
    list_folder,
    verify_file,
)
from forgepulse.sources.lake import lake_day, lake_path
from forgepulse.storage import Location, WorkFolder, materialize

LANDING_RESULT_SCHEMA = "file_path string, status string, bytes bigint"
VERIFICATION_RESULT_SCHEMA = "file_name string, status string, lines bigint"


def land_files(
    manifest: DataFrame, lake: str, refetch: RefetchPolicy = RefetchPolicy.NEVER
) -> DataFrame:
    """Copy the manifest's files to the lake unchanged; report each as `landed`, `empty` or `missing`.

    Existing files are skipped by default. Any other `refetch` policy also verifies archives, so
    a `corrupt` download never enters the lake. Files are staged and moved into place only once
    complete, so tasks and entire runs are safe to retry. Partial files left by a lost executor
    are deleted with the run's staging folder.
    """
    root = Location(manifest.sparkSession, lake)
    staging = WorkFolder(root, "_landing")
    transfers = manifest.select(
        "url", lake_path("source_date", "file_name").alias("file_path")
    )
    try:
        land_task = partial(land_file, root.uri, staging.uri, refetch=refetch)
        results = materialize(
            for_each_file(transfers, land_task, LANDING_RESULT_SCHEMA)
        )
    finally:
        staging.remove()
    return results.select(
        F.substring_index("file_path", "/", -1).alias("file_name"),
        lake_day("file_path").alias("source_date"),
        "status",
        "bytes",
    )


def list_lake(
    spark: SparkSession, lake: str, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """List each file's `file_path`, `size_bytes` and `modified_at` for `days` (default: all days).

    Spark's built-in file sources would omit the empty and temporary files that checks look for.
    """
    root = Location(spark, lake)
    folder_names = (
        (root / "data").names() if days is None else [day.isoformat() for day in days]
    )
    folders = create_literal_table(
        spark, [(f"data/{name}",) for name in folder_names], "folder string"
    )
    return for_each_file(folders, partial(list_folder, root.uri), schemas.LAKE_FILES)


def verify_lake_files(
    spark: SparkSession, lake: str, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Fully decompress each archive and report it as `ok`, with its line count, or `corrupt`.

    A single truncated archive fails an entire load, and the error names only the first such file.
    """
    archives = list_lake(spark, lake, days).where(
        F.col("file_path").endswith(".json.gz")
    )
    verify_task = partial(verify_file, Location(spark, lake).uri)
    return for_each_file(
        materialize(archives.select("file_path")),
        verify_task,
        VERIFICATION_RESULT_SCHEMA,
    )
