"""Queries that each apply one column function to the events in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions import events, times
from forgepulse.functions.json_text import with_parsed_json
from forgepulse.sources.extracts import activity_history, event_lines, lake_events


def user_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actor's login for each event."""
    name_col = events.user_name(F.col("actor"))
    return lake_events(spark, data_dir).select("id", name_col.alias("user_name"))


def repo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository id for each event."""
    id_col = events.repo_id(F.col("repo"))
    return lake_events(spark, data_dir).select("id", id_col.alias("repo_id"))


def repo_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository name for each event, without the owner prefix."""
    name_col = events.repo_name(F.col("repo"))
    return lake_events(spark, data_dir).select("id", name_col.alias("repo_name"))


def org_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each event has an organisation."""
    has_org = events.org_exists(F.col("org"))
    return lake_events(spark, data_dir).select("id", has_org.alias("org_exists"))


def count_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit count for each event."""
    commit_count = events.count_commits(F.col("payload"))
    return lake_events(spark, data_dir).select(
        "id", commit_count.alias("count_commits")
    )


def payload_value(spark: SparkSession, data_dir: str, key: str = "head") -> DataFrame:
    """Return one payload value for each event, by default the head commit of a push."""
    value = events.payload_value(F.col("payload"), key)
    return lake_events(spark, data_dir).select("id", value.alias(key))


def payload_values(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[str, ...] = ("action", "ref", "size", "commits"),
) -> DataFrame:
    """Return each event's type and one column per requested payload key."""
    values = (events.payload_value(F.col("payload"), key).alias(key) for key in keys)
    return lake_events(spark, data_dir).select("id", "type", *values)


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original `created_at` string and its parsed timestamp for each raw line."""
    lines = event_lines(spark, data_dir)
    raw_created_at = F.col("event.created_at")
    return with_parsed_json(
        lines, "event", F.col("line"), "struct<created_at string>"
    ).select(
        "line_id",
        raw_created_at.alias("written"),
        times.parse_created_at(raw_created_at).alias("created_at"),
    )


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each stored event."""
    day = times.event_day("created_at")
    return activity_history(spark, data_dir).select("id", day.alias("day"))


def event_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC weekday of each stored event."""
    weekday = times.event_weekday("created_at")
    return activity_history(spark, data_dir).select("id", weekday.alias("weekday"))
