"""Catalog helpers for databases and full-refresh derived tables.

Every table has an explicit location in its database, so a session without a persistent metastore
can still find tables from earlier runs. A derived table alternates between two directories, so
its last valid version stays intact while the next is written.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forgepulse.session import session_settings
from forgepulse.storage import Location, create_scratch_folder

# Writing many small partitions is slow regardless of row count, so use every core.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Suffix of a derived table's alternate directory, and of its marker while that directory is active.
ALTERNATE_SUFFIX = ".alternate"

# A data quality check that raises if the DataFrame fails validation.
Check = Callable[[DataFrame], None]


def sql_string(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if it does not exist and return its name."""
    location_clause = (
        f"LOCATION {sql_string(str(Location(spark, location)))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {location_clause}")
    return name


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database on shared storage whose files are deleted on application exit."""
    folder = create_scratch_folder(spark, "database")
    return create_database(spark, f"scratch_{uuid.uuid4().hex}", str(folder))


def table_folder(spark: SparkSession, name: str) -> str:
    """Return the directory containing the table's current version."""
    (main_path, _), (alternate_path, marker) = _get_version_locations(spark, name)
    return alternate_path if marker.exists() else main_path


def is_derived(spark: SparkSession, name: str) -> bool:
    """Return whether `name` is marked as derived, meaning it can be recomputed and overwritten."""
    return any(marker.exists() for _, marker in _get_version_locations(spark, name))


def is_built(spark: SparkSession, name: str) -> bool:
    """Return whether any version of the derived table has been saved."""
    return (
        is_derived(spark, name) and Location(spark, table_folder(spark, name)).exists()
    )


def claim_as_derived(spark: SparkSession, name: str) -> None:
    """Mark `name` as derived only if it is unused, so a typo cannot overwrite a loaded table."""
    if is_derived(spark, name):
        return
    (main_path, _), (_, marker) = _get_version_locations(spark, name)
    if spark.catalog.tableExists(name) or Location(spark, main_path).exists():
        raise FileExistsError(
            f"{name} already holds data that was not saved as a derived table"
        )
    marker.write_text("")


def save_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    check: Check | None = None,
) -> DataFrame:
    """Save `df` as a derived table, replacing any previous version, and read it back.

    The new version is published only after it is fully written and has passed `check`.
    """
    spark = df.sparkSession
    claim_as_derived(spark, name)
    (folder, marker), (_, old_marker) = sorted(
        _get_version_locations(spark, name), key=lambda version: version[1].exists()
    )
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    with session_settings(spark, WRITE_SETTINGS if partition_by else {}):
        # Force static overwrite: a cluster default of dynamic would leave stale partitions.
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(folder, "overwrite", list(partition_by) or None)
    staged_df = spark.read.schema(df.schema).parquet(folder)
    if check:
        check(staged_df)

    old_marker.rename(marker)
    unregister_derived(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({staged_df.schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {sql_string(folder)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*df.columns)


def unregister_derived(spark: SparkSession, name: str) -> None:
    """Drop a derived table or view from the catalog if it exists, keeping its files."""
    if spark.catalog.tableExists(name):
        is_view = spark.catalog.getTable(name).tableType == "VIEW"
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {name}")


def _get_version_locations(
    spark: SparkSession, name: str
) -> list[tuple[str, Location]]:
    """Return a table's main and alternate directories, each with its active-version marker."""
    database, _, table = name.lower().rpartition(".")
    db_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    folders = (table, table + ALTERNATE_SUFFIX)
    return [
        (f"{db_uri}/{f}", Location(spark, f"{db_uri}/_derived/{f}")) for f in folders
    ]
