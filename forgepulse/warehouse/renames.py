"""Repository and account name histories with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import user_name
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.skew import lookup_join
from forgepulse.operators.timeline import (
    greatest_before,
    min_following,
    running_total,
    scan_timeline,
)
from forgepulse.storage import materialize


def repo_name_history(activity: DataFrame) -> DataFrame:
    """Return the name history of each repository."""
    return build_name_history(activity, "repo_id", "repo_name")


def user_login_history(events: DataFrame) -> DataFrame:
    """Return each account's login names, which the activity table treats as separate users."""
    logins_df = events.select(
        F.col("actor.id").alias("actor_id"),
        user_name(F.col("actor")).alias("user_name"),
        "created_at",
    )
    return build_name_history(logins_df, "actor_id", "user_name")


def build_name_history(df: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Return a `version`, `valid_from` and `valid_to` for each consecutive run of a key's name.

    Reverting to an earlier name starts a new version. Timestamp ties resolve to the greatest name,
    so the result is independent of load order. Renames are rare, and keys that were never renamed
    are reduced to their first event.
    """
    names_df = filter_not_null(df, key_col, "created_at").where(F.col(name_col) != "")
    names_df = names_df.select(
        key_col, name_col, F.col("created_at").alias("valid_from")
    )
    first_seen_df = materialize(
        names_df.groupBy(key_col, name_col).agg(F.min("valid_from").alias("valid_from"))
    )
    renamed_keys_df = first_seen_df.groupBy(key_col).count().where(F.col("count") > 1)
    timeline_df = materialize(
        first_seen_df.unionByName(
            lookup_join(names_df, renamed_keys_df, [key_col], "semi")
        )
        .groupBy(key_col, "valid_from")
        .agg(F.max(name_col).alias(name_col))
    )
    previous = greatest_before(F.struct("valid_from", name_col))
    changes_df = materialize(
        scan_timeline(timeline_df, [key_col], "valid_from", previous=previous)
        .where(~F.col(name_col).eqNullSafe(F.col("previous")[name_col]))
        .drop("previous")
    )
    scans = {
        "version": running_total(F.lit(1)),
        "valid_to": min_following("valid_from"),
    }
    versions_df = scan_timeline(changes_df, [key_col], "valid_from", **scans)
    return versions_df.select(
        key_col, F.col("version").cast("int"), name_col, "valid_from", "valid_to"
    )
