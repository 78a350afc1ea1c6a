"""Activity reports by hour of the week, over time and by push size."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import WEEKDAYS, hour_of_day, utc_date, utc_week
from forgepulse.operators import measures
from forgepulse.operators.calendar import days_spanned
from forgepulse.operators.rows import filter_not_null, create_literal_table
from forgepulse.schemas import PUSH

ACTIVE_USER_WINDOW_DAYS = (1, 7, 28)


def weekday_hour_profile(activity: DataFrame) -> DataFrame:
    """Aggregate activity for every UTC weekday and hour, by organisation vs. personal repository."""
    group_keys = ["org_exists", "weekday_no", "hour"]
    grid = create_literal_table(
        activity.sparkSession,
        [
            (org_exists, weekday_no, WEEKDAYS[weekday_no], hour)
            for org_exists, weekday_no, hour in itertools.product(
                (False, True), range(7), range(24)
            )
        ],
        "org_exists boolean, weekday_no int, weekday string, hour int",
    )
    hourly_counts = (
        filter_not_null(activity, "created_at")
        .withColumn("weekday_no", F.weekday(utc_date("created_at")))
        .withColumn("hour", hour_of_day("created_at"))
        .groupBy(*group_keys)
        .agg(measures.events(), measures.commits(), measures.users())
    )
    share = F.try_divide(
        "events", F.sum("events").over(Window.partitionBy("org_exists"))
    )
    return (
        grid.join(hourly_counts, group_keys, "left")
        .fillna(0)
        .select(
            "org_exists",
            "weekday",
            "hour",
            "events",
            "commits",
            "users",
            share.alias("share"),
        )
    )


def weekly_type_trends(activity: DataFrame) -> DataFrame:
    """Return each event type's weekly count, share of the weekly total and week-over-week growth."""
    weekly_counts = (
        filter_not_null(activity, "created_at")
        .groupBy(utc_week("created_at").alias("week"), "type")
        .agg(measures.events())
    )
    previous_week_window = (
        Window.partitionBy("type").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    events = F.col("events")
    previous_events = F.col("previous_events")
    return (
        weekly_counts.withColumn(
            "share", events / F.sum(events).over(Window.partitionBy("week"))
        )
        .withColumn(
            "previous_events", F.zeroifnull(F.sum(events).over(previous_week_window))
        )
        .withColumn("growth", F.try_divide(events - previous_events, previous_events))
    )


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Return exact trailing 1-, 7- and 28-day active user counts for each loaded day.

    On any day, a user is counted only through their most recent active date. Users can therefore
    be pre-aggregated by active date and the number of days it remained their most recent. Only
    that small aggregate is exploded into days, rather than the per-user rows.
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS)
    next_active_date = F.lead("active_on").over(
        Window.partitionBy("user_name").orderBy("active_on")
    )
    user_counts = (
        filter_not_null(activity, "user_name", "created_at")
        .select("user_name", utc_date("created_at").alias("active_on"))
        .distinct()
        .withColumn(
            "latest_for",
            F.least(F.datediff(next_active_date, "active_on"), F.lit(max_window_days)),
        )
        .groupBy("active_on", "latest_for")
        .agg(F.count("*").alias("users"))
    )

    def count_active_users(days: int) -> Column:
        return F.sum(F.when(F.col("days_ago") < days, F.col("users"))).alias(
            f"users_{days}d"
        )

    active_counts = (
        user_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
        )
        .groupBy(F.date_add("active_on", "days_ago").alias("day"))
        .agg(*map(count_active_users, ACTIVE_USER_WINDOW_DAYS))
    )
    return (
        days_spanned(activity, "source_date")
        .join(active_counts, "day", "left")
        .fillna(0)
        .withColumn("stickiness", F.try_divide("users_1d", f"users_{max_window_days}d"))
    )


def push_size_histogram(activity: DataFrame) -> DataFrame:
    """Count pushes and commits by push size, in buckets that start at powers of two."""
    counts_by_size = (
        activity.where(F.col("type") == PUSH)
        .groupBy("org_exists", "count_commits")
        .agg(F.count("*").alias("pushes"), measures.commits())
    )
    # Use the bit length to avoid the rounding errors of a floating-point logarithm.
    highest_bit = F.expr("shiftleft(1L, length(bin(count_commits)) - 1)")
    bucket = F.when(F.col("count_commits") >= 1, highest_bit).otherwise(0)
    owner_type_window = Window.partitionBy("org_exists")
    cumulative_pushes = F.sum("pushes").over(owner_type_window.orderBy("bucket"))
    return (
        counts_by_size.groupBy("org_exists", bucket.alias("bucket"))
        .agg(*measures.sums("pushes", "commits"))
        .withColumn(
            "cumulative_share",
            cumulative_pushes / F.sum("pushes").over(owner_type_window),
        )
    )
