"""Build the manifest of expected hourly files and reconcile it with the lake listing."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.calendar import calendar_days, explode_hours
from forgepulse.sources.lake import hourly_file_name, lake_path


def build_hourly_manifest(
    spark: SparkSession,
    first_day: dt.date,
    last_day: dt.date,
    base_url: str,
    first_hour: int = 0,
    last_hour: int = 23,
) -> DataFrame:
    """Return the expected files for inclusive day and hour ranges. Fails on a reversed range."""
    days = calendar_days(spark, first_day, last_day)
    return build_manifest_for_days(days, base_url, first_hour, last_hour)


def build_manifest_for_days(
    days: DataFrame, base_url: str, first_hour: int = 0, last_hour: int = 23
) -> DataFrame:
    """Return `source_date`, `hour`, `file_name` and `url` for each hour of each `day`."""
    file_name = hourly_file_name("day", "hour")
    return explode_hours(days, first_hour, last_hour).select(
        F.col("day").alias("source_date"),
        "hour",
        file_name.alias("file_name"),
        F.concat(F.lit(f"{base_url.removesuffix('/')}/"), file_name).alias("url"),
    )


def missing_hours(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the expected files that are `absent` from their exact lake path, or `empty`."""
    size = F.col("size_bytes")
    problem = F.when(size.isNull(), "absent").when(size == 0, "empty")
    return (
        manifest.withColumn("file_path", lake_path("source_date", "file_name"))
        .join(listing, "file_path", "left")
        .select("source_date", "hour", "file_name", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def stray_files(listing: DataFrame) -> DataFrame:
    """Find and classify files under `data/` that are not at a valid hourly file path.

    `kind` is `temporary`, `second_copy`, `padded_hour`, `wrong_folder` or `unknown`. If the date
    and hour can be parsed from the name, `intended_path` is that hour's lake path. `fills_gap` is
    true when that path is missing or empty, so the unexpected file may be the only copy.
    """
    path = F.col("file_path")
    name = F.substring_index(path, "/", -1)
    pattern = r"(\d{4}-\d\d-\d\d)-([01]?\d|2[0-3])\.json\.gz"
    day = F.regexp_extract(name, pattern, 1).try_cast("date")
    expected_name = hourly_file_name(
        day, F.regexp_extract(name, pattern, 2).try_cast("int")
    )
    kind = (
        F.when(name.rlike(r"^[_.]|\.tmp$"), "temporary")
        .when(day.isNull(), "unknown")
        .when(name.rlike(r"\.gz\.\d+$"), "second_copy")
        .when(name.rlike(r"-0\d\.json\.gz$"), "padded_hour")
        .when(name == expected_name, "wrong_folder")
        .otherwise("unknown")
    )
    unexpected_files = (
        listing.where(path.startswith("data/"))
        .withColumn("kind", kind)
        .withColumn(
            "intended_path", F.when(day.isNotNull(), lake_path(day, expected_name))
        )
        .where(~path.eqNullSafe(F.col("intended_path")))
    )
    sizes = listing.select(
        path.alias("intended_path"), F.col("size_bytes").alias("held_bytes")
    )
    fills_gap = F.col("intended_path").isNotNull() & (F.zeroifnull("held_bytes") == 0)
    return unexpected_files.join(sizes, "intended_path", "left").select(
        "file_path", "size_bytes", "kind", "intended_path", fills_gap.alias("fills_gap")
    )
