"""Repository and user dimension tables for reporting."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.events import is_bot
from forgepulse.functions.times import utc_date
from forgepulse.operators import measures
from forgepulse.operators.rows import filter_not_null, create_literal_table
from forgepulse.storage import materialize, release_snapshots
from forgepulse.warehouse.keyed import KeyedTable

# `named_at` is when the name was last seen. It stops late-arriving events overwriting a newer name.
REPO_DIMENSION_SCHEMA = """
    repo_id bigint, repo_name string, named_at timestamp, first_seen timestamp,
    last_seen timestamp, first_merge int, last_merge int
"""


def upsert_repo_dimension(activity: DataFrame, table_name: str) -> DataFrame:
    """Upsert new activity into the repository dimension, which has one row per repository.

    Each row stores all the state that later merges need, so earlier activity is never rescanned
    and only repositories with new activity are written. Returns the full dimension, with each
    row's `merge_action` for this merge: `inserted`, `updated` or `kept`.
    """
    table = _open_repo_table(activity.sparkSession, table_name)
    version = table.next_version()
    updates_df = materialize(
        filter_not_null(activity, "repo_id", "created_at")
        .groupBy("repo_id", F.nullif("repo_name", F.lit("")).alias("repo_name"))
        .agg(
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .withColumns(
            {
                "named_at": F.when(F.col("repo_name").isNotNull(), F.col("last_seen")),
                "first_merge": F.lit(version),
                "last_merge": F.lit(version),
            }
        )
    )
    merged_df = (
        table.matching(updates_df.select("repo_id"))
        .unionByName(updates_df)
        .groupBy("repo_id")
        .agg(
            F.max(F.struct("named_at", "repo_name")).alias("latest"),
            *(F.min(column).alias(column) for column in ("first_seen", "first_merge")),
            *(F.max(column).alias(column) for column in ("last_seen", "last_merge")),
        )
    )
    table.upsert(merged_df.select("*", "latest.*"), version)
    release_snapshots(updates_df)
    action = (
        F.when(F.col("first_merge") == version, "inserted")
        .when(F.col("last_merge") == version, "updated")
        .otherwise("kept")
    )
    return table.read().select(
        "repo_id", "repo_name", "first_seen", "last_seen", action.alias("merge_action")
    )


def refresh_repo_dimension(
    activity: DataFrame, table_name: str, source_date: dt.date
) -> DataFrame:
    """Upsert one source date of activity, or load the full history on the first run."""
    if _open_repo_table(activity.sparkSession, table_name).next_version() == 1:
        return upsert_repo_dimension(activity, table_name)
    return upsert_repo_dimension(
        activity.where(F.col("source_date") == source_date), table_name
    )


def user_dimension(activity: DataFrame) -> DataFrame:
    """Build one row per user with counts, first and last seen times, and top event type and repo.

    Grouping sets aggregate each user's rows by type, repository and day in a single scan. In each
    set the other two columns are null, so one further aggregation can combine all three.
    """
    grouping_columns = ("type", "repo_id", "day")
    grouped_df = (
        filter_not_null(activity, "user_name")
        .withColumn("day", utc_date("created_at"))
        .groupingSets(
            [["user_name", column] for column in grouping_columns],
            "user_name",
            *grouping_columns,
        )
        .agg(
            (F.grouping("type") == 0).alias("by_type"),
            measures.events(),
            measures.commits(),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )

    def sum_measure(measure: str) -> Column:
        return F.sum(F.when(F.col("by_type"), F.col(measure))).alias(measure)

    def most_frequent(column: str) -> Column:
        return F.min(
            F.when(F.col(column).isNotNull(), F.struct(-F.col("events"), column))
        )[column]

    users_df = grouped_df.groupBy("user_name").agg(
        sum_measure("events"),
        sum_measure("commits"),
        F.count("repo_id").alias("repos"),
        F.count("day").alias("active_days"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        most_frequent("type").alias("top_type"),
        most_frequent("repo_id").alias("top_repo_id"),
    )
    return users_df.withColumn("is_bot", is_bot(F.col("user_name")))


def _open_repo_table(spark: SparkSession, table_name: str) -> KeyedTable:
    return KeyedTable(
        create_literal_table(spark, [], REPO_DIMENSION_SCHEMA), table_name, ["repo_id"]
    )
