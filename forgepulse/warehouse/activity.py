"""The activity table: one flat row per event, partitioned by source date and then event date.

Both partition levels are needed. Reports filter on event date, but a day's files also contain late
and misdated events, so only the source date identifies the rows that a reload must replace.
"""

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.functions.times import utc_date
from forgepulse.operators import measures
from forgepulse.operators.calendar import created_between
from forgepulse.warehouse.table import Table

TIME_PARTITIONS = ("source_date", "event_date")
STORED_ACTIVITY_SCHEMA = f"{schemas.ACTIVITY}, source_date date, event_date date"


def get_or_create_activity_table(
    spark: SparkSession, name: str, file_format: str = "parquet", **options: str
) -> Table:
    """Return the named activity table, creating an empty one if it does not exist."""
    return Table(
        spark, name, STORED_ACTIVITY_SCHEMA, TIME_PARTITIONS, file_format, **options
    )


def with_event_date(activity: DataFrame) -> DataFrame:
    return activity.withColumn("event_date", utc_date("created_at"))


def repartition_by_time(activity: DataFrame) -> DataFrame:
    """Add `event_date` and rebalance by the partition columns before writing.

    Shuffling on the timestamp would make every task write a file for every date, and a plain
    repartition on the dates would send a whole day to one task. Rebalancing avoids both.
    """
    return with_event_date(activity).hint("rebalance", *TIME_PARTITIONS)


def append_activity(
    activity: DataFrame, name: str, file_format: str = "parquet", **options: str
) -> Table:
    """Append activity rows to the named table. Not idempotent: a rerun creates duplicates."""
    table = get_or_create_activity_table(
        activity.sparkSession, name, file_format, **options
    )
    table.append(with_event_date(activity))
    return table


def export_activity(
    activity: DataFrame,
    output_format: str,
    location: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append the nine activity columns to a destination outside the catalog.

    `output_format` is any Spark data source installed on the cluster, and `options` are passed to
    it. File formats require a `location` and are partitioned by event date. For hosted warehouse
    connectors, omit `location` and set the table name and partitioning in `options`.
    """
    df = with_event_date(activity.select(*schemas.ACTIVITY_COLUMNS))
    df = df.hint("rebalance", "event_date")
    writer = (
        df.write.partitionBy("event_date") if location else df.drop("event_date").write
    )
    writer.options(**options or {}).save(location, output_format, mode="append")


def read_export(
    spark: SparkSession,
    output_format: str,
    location: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read exported activity rows from `location`, including `event_date`."""
    schema = f"{schemas.ACTIVITY}, event_date date"
    return spark.read.options(**options or {}).load(location, output_format, schema)


def day_of(partition: str) -> dt.date:
    """Parse the leading `source_date` value from a partition name."""
    return dt.date.fromisoformat(partition.split("/")[0].removeprefix("source_date="))


def replace_days(table: Table, activity: DataFrame, days: Collection[dt.date]) -> None:
    """Overwrite the given source dates with `activity`, across all their event date partitions."""
    table.replace_partitions(
        with_event_date(activity), replacing=list_partitions_for_days(table, days)
    )


def list_partitions_for_days(table: Table, days: Collection[dt.date]) -> list[str]:
    return [
        name for day in days for name in table.partitions(under=f"source_date={day}")
    ]


def get_loaded_days(
    table: Table, first_day: dt.date, last_day: dt.date
) -> set[dt.date]:
    """Return the source dates in an inclusive range that have rows in the table."""
    in_range = table.read().where(F.col("source_date").between(first_day, last_day))
    return {
        row.source_date for row in in_range.select("source_date").distinct().collect()
    }


def day_totals(table: Table) -> DataFrame:
    """Return totals per source date. Far more events than ids indicates a duplicate load."""
    id_count = F.count_distinct("id").alias("ids")
    by_day = table.read().groupBy("source_date")
    return by_day.agg(
        measures.events(), id_count, measures.commits(), measures.org_events()
    )


def read_event_dates(table: Table, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Read the events created in an inclusive date range, using partition pruning."""
    return created_between(table.read(), first_day, last_day)


def filter_to_affected_dates(activity: DataFrame, source_date: dt.date) -> DataFrame:
    """Return all rows for the event dates, including null, that occur in one source date.

    Tables aggregated by event date must reprocess these rows after `source_date` is loaded.
    """
    loaded = (
        activity.where(F.col("source_date") == source_date)
        .select("event_date")
        .distinct()
    )
    dates = [row.event_date for row in loaded.collect()]
    matches_null_date = F.isnull("event_date") & F.lit(None in dates)
    return activity.where(F.col("event_date").isin(dates) | matches_null_date)
