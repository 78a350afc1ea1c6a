"""Audits of past loads for missing, duplicate and late-arriving rows, and volume anomalies."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import utc_date
from forgepulse.operators import measures
from forgepulse.operators.calendar import hourly_counts
from forgepulse.operators.rows import filter_not_null
from forgepulse.schemas import ACTIVITY_COLUMNS
from forgepulse.storage import materialize


def reconcile(lake_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Count lake rows, table rows, and the table's missing and surplus rows per source date.

    Rows are matched one to one on all nine activity columns, so a duplicate load shows up as
    surplus. Table rows whose source date is absent from the lake input are counted but not
    compared, so reconciling one week does not shuffle the whole table.
    """
    lake_df = materialize(lake_df)
    lake_dates = [row[0] for row in lake_df.select("source_date").distinct().collect()]
    in_lake_dates = F.col("source_date").isin(lake_dates)

    def tag_source(df: DataFrame, in_lake: bool) -> DataFrame:
        return df.select("source_date", *ACTIVITY_COLUMNS).withColumns(
            {"lake_rows": F.lit(int(in_lake)), "table_rows": F.lit(int(not in_lake))}
        )

    count_aggs = measures.sums("lake_rows", "table_rows")
    comparison_df = (
        tag_source(lake_df, True)
        .unionByName(tag_source(table_df.where(in_lake_dates), False))
        .groupBy("source_date", *ACTIVITY_COLUMNS)
        .agg(*count_aggs)
    )
    count_diff = F.col("lake_rows") - F.col("table_rows")
    return (
        comparison_df.unionByName(tag_source(table_df.where(~in_lake_dates), False))
        .groupBy("source_date")
        .agg(
            *count_aggs,
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        )
    )


def repeated_load_audit(activity: DataFrame) -> DataFrame:
    """Count how often each source date was loaded and how many of its ids arrived earlier too.

    The source can duplicate individual events, but only a repeated load duplicates every row of
    a date, so `times_loaded` is the minimum number of copies across that date's rows.
    """
    load_counts_df = (
        activity.groupBy("source_date", *ACTIVITY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("source_date")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("distinct_rows"),
            F.min("copies").alias("times_loaded"),
        )
    )
    # collect_set is bounded by the number of source dates, however many duplicates an id has.
    redelivered_df = (
        filter_not_null(activity, "id")
        .groupBy("id")
        .agg(F.collect_set("source_date").alias("days"))
        .select(
            F.explode(F.array_remove("days", F.array_min("days"))).alias("source_date")
        )
        .groupBy("source_date")
        .agg(F.count("*").alias("earlier_ids"))
    )
    return load_counts_df.join(redelivered_df, "source_date", "left").fillna(
        {"earlier_ids": 0}
    )


def conflicting_event_ids(activity: DataFrame) -> DataFrame:
    """Return the ids stored with conflicting values, and the columns that differ.

    Exact duplicates are safe to drop. For these ids, deduplication or a merge has to choose
    between versions, so they should be reviewed first.
    """
    value_columns = [column for column in ACTIVITY_COLUMNS if column != "id"]

    def get_name_if_conflicting(column: str) -> Column:
        is_partially_null = F.count(column).between(1, F.count("*") - 1)
        return F.when(
            is_partially_null | (F.min(column) != F.max(column)), F.lit(column)
        )

    return (
        filter_not_null(activity, "id")
        .groupBy(*ACTIVITY_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("source_date").alias("first_date"))
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            *measures.sums("copies"),
            F.min("first_date").alias("first_date"),
            F.max("first_date").alias("last_change_date"),
            F.concat_ws(",", *map(get_name_if_conflicting, value_columns)).alias(
                "differing_columns"
            ),
        )
        .where(F.col("versions") > 1)
    )


def late_arrival_report(activity: DataFrame) -> DataFrame:
    """Return row counts and cumulative completeness per event date and arrival lag in days."""
    arrivals_df = (
        filter_not_null(activity, "created_at")
        .withColumn("event_date", utc_date("created_at"))
        .groupBy(
            "event_date", F.datediff("source_date", "event_date").alias("lag_days")
        )
        .agg(measures.events())
    )
    date_window = Window.partitionBy("event_date")
    running_total = F.sum("events").over(date_window.orderBy("lag_days"))
    return arrivals_df.withColumn(
        "complete_share", running_total / F.sum("events").over(date_window)
    )


def hourly_volume_anomalies(
    activity: DataFrame, first_day: dt.date, last_day: dt.date, tolerance: float = 0.5
) -> DataFrame:
    """Classify each hour in a date range as `low`, `high` or `normal`, including empty hours.

    An hour's `baseline` is the median event count for the same weekday and hour over the range,
    which is robust to the outages and duplicate loads this audit detects.
    """
    hourly_df = hourly_counts(activity, first_day, last_day)
    weekday_hour_window = Window.partitionBy(F.weekday("day"), "hour")
    events = F.col("events")
    baseline = F.col("baseline")
    status = (
        F.when(events < baseline * (1 - tolerance), "low")
        .when(events > baseline * (1 + tolerance), "high")
        .otherwise("normal")
    )
    median = F.median("events").over(weekday_hour_window).cast("bigint")
    return hourly_df.select("hour_start", events, median.alias("baseline")).withColumn(
        "status", status
    )
