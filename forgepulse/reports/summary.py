"""The five dashboard measures, aggregated by any combination of dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import event_day, event_weekday, utc_date, weekday_name
from forgepulse.operators import measures

DIMENSIONS = ("day", "weekday", "type", "user_name", "repo_id", "org_exists")


def activity_summary(
    activity: DataFrame, by: Sequence[str] = ("day", "weekday", "type")
) -> DataFrame:
    """Count events, commits, distinct users and repositories, and organisation events per group."""
    if unknown := set(by) - set(DIMENSIONS):
        raise ValueError(
            f"cannot summarise by {sorted(unknown)}; choose from {DIMENSIONS}"
        )
    if "day" not in by:
        return measures.summarise(
            activity.withColumn("weekday", event_weekday("created_at")), *by
        )
    # Add labels after grouping by date, so dates are formatted per group rather than per event.
    other_dimensions = [name for name in by if name not in ("day", "weekday")]
    summary_df = measures.summarise(
        activity, utc_date("created_at").alias("date"), *other_dimensions
    )
    return with_day_labels(summary_df).select(*by, *measures.MEASURE_NAMES)


def with_event_day_labels(activity: DataFrame) -> DataFrame:
    """Return each event's id and timestamp with the `day` and `weekday` used by the summary."""
    return activity.select(
        "id",
        "created_at",
        event_day("created_at").alias("day"),
        event_weekday("created_at").alias("weekday"),
    )


def with_day_labels(df: DataFrame) -> DataFrame:
    """Add `day` and `weekday` labels derived from the `date` column."""
    return df.withColumns(
        {"day": F.col("date").cast("string"), "weekday": weekday_name("date")}
    )
