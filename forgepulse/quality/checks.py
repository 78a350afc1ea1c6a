"""Data quality checks for any table: not-null columns, unique keys and freshness."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import seconds_between
from forgepulse.operators.rows import filter_not_null, create_literal_table
from forgepulse.schemas import ACTIVITY_COLUMNS

CHECK_REPORT_SCHEMA = "check_name string, column_name string, failures bigint"
WARN_AFTER = dt.timedelta(days=1)
ERROR_AFTER = dt.timedelta(days=2)


def check_table(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[str | Sequence[str]] = (),
) -> DataFrame:
    """Return the number of `failures` for each check, including checks that pass.

    A `not_null` check counts the rows where its column is null. A `unique` check, on a column or
    a composite key, counts the rows beyond the first for each key; keys with a null are ignored.
    """
    reports = [create_literal_table(df.sparkSession, [], CHECK_REPORT_SCHEMA)]
    if not_null:
        reports.append(_count_nulls(df, not_null))
    reports += [
        _count_duplicates(df, [key] if isinstance(key, str) else key) for key in unique
    ]
    return reduce(DataFrame.unionByName, reports)


def check_activity(activity: DataFrame) -> DataFrame:
    """Check that the activity columns used by reports are not null and that ids are unique."""
    required_columns = [column for column in ACTIVITY_COLUMNS if column != "public"]
    return check_table(activity, not_null=required_columns, unique=["id"])


def source_freshness(
    df: DataFrame,
    time_column: str,
    as_of: dt.datetime,
    warn_after: dt.timedelta = WARN_AFTER,
    error_after: dt.timedelta = ERROR_AFTER,
    per: str | None = None,
) -> DataFrame:
    """Return the `latest` timestamp, its age and a status for the table and each `per` value.

    The status is `pass`, `warn` or `error`. Timestamps after `as_of` are ignored, so a single
    future-dated row cannot hide a stalled feed.
    """
    latest = F.max(F.when(F.col(time_column) <= as_of, F.col(time_column))).alias(
        "latest"
    )
    latest_df = df.groupBy(*([per] if per else [])).agg(latest)
    report_df = latest_df.agg(F.max("latest").alias("latest")).withColumn(
        "scope", F.lit("table")
    )
    if per:
        per_group_df = filter_not_null(latest_df, per).withColumn("scope", F.lit(per))
        report_df = per_group_df.unionByName(report_df, allowMissingColumns=True)
    age = seconds_between("latest", F.lit(as_of))
    status = freshness_status(age, warn_after, error_after)
    return report_df.select(
        "scope", *latest_df.columns, age.alias("age_seconds"), status.alias("status")
    )


def freshness_status(
    age_seconds: Column,
    warn_after: dt.timedelta = WARN_AFTER,
    error_after: dt.timedelta = ERROR_AFTER,
) -> Column:
    return (
        F.when(
            age_seconds.isNull() | (age_seconds > error_after.total_seconds()), "error"
        )
        .when(age_seconds > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )


def _count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_counts_df = df.agg(
        *(F.count_if(F.isnull(column)).alias(column) for column in columns)
    )
    report_df = null_counts_df.unpivot([], list(columns), "column_name", "failures")
    return report_df.withColumn("check_name", F.lit("not_null"))


def _count_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return filter_not_null(df, *key_columns).agg(
        F.lit("unique").alias("check_name"),
        F.lit(", ".join(key_columns)).alias("column_name"),
        (F.count("*") - F.count_distinct(*key_columns)).alias("failures"),
    )
