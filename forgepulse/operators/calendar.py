"""Date and hour spines, for results that must include periods with no activity."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.times import at_hour, hour_start, midnight
from forgepulse.operators import measures


def days_between(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    """Return the dates in an inclusive range. Raise ValueError if the range is reversed."""
    if last_day < first_day:
        raise ValueError(f"the date range is reversed: {first_day} to {last_day}")
    return [
        first_day + dt.timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def calendar_days(
    spark: SparkSession, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Return one row per `day` in an inclusive date range."""
    offsets = spark.range(0, len(days_between(first_day, last_day)), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day")
    )


def days_spanned(df: DataFrame, column: str) -> DataFrame:
    """Return one row per `day` from the earliest to the latest date in `column`."""
    date_range = df.agg(F.sequence(F.min(column), F.max(column)).alias("days"))
    return date_range.select(F.explode("days").alias("day"))


def explode_hours(df: DataFrame, first_hour: int = 0, last_hour: int = 23) -> DataFrame:
    """Repeat each row for every `hour` in an inclusive range."""
    if not 0 <= first_hour <= last_hour <= 23:
        raise ValueError(
            f"hours must ascend within 0 to 23, not {first_hour} to {last_hour}"
        )
    return df.withColumn(
        "hour", F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour)))
    )


def created_between(
    activity: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Filter to rows created in an inclusive range of UTC dates, allowing predicate pushdown."""
    created_at = F.col("created_at")
    end = midnight(last_day + dt.timedelta(days=1))
    if "event_date" in activity.columns:
        activity = activity.where(F.col("event_date").between(first_day, last_day))
    return activity.where((created_at >= midnight(first_day)) & (created_at < end))


def hourly_counts(
    activity: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Count `events` per `day`, `hour` and `hour_start` in a date range, filling gaps with 0."""
    hours = explode_hours(calendar_days(activity.sparkSession, first_day, last_day))
    counts = (
        created_between(activity, first_day, last_day)
        .groupBy(hour_start("created_at").alias("hour_start"))
        .agg(measures.events())
    )
    return (
        hours.withColumn("hour_start", at_hour("day", F.col("hour")))
        .join(counts, "hour_start", "left")
        .fillna({"events": 0})
    )
