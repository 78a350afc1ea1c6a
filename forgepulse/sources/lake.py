"""Readers for the lake, which stores each hour's events in `data/<day>/<day>-<hour>.json.gz`.

A row's `source_date` is the date of the partition folder it was read from. Data is loaded by
source date, which may differ from the date on which the event was created.
"""

import datetime as dt
import logging
import posixpath
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.operators.flatten import parse_events
from forgepulse.storage import Location

log = logging.getLogger(__name__)

# Sort keys that restore the order in which the source wrote the lines.
ARRIVAL_ORDER = ("source_date", "source_hour", "line_id")

# Smaller archives are parsed in seconds, so a shuffle would not speed them up.
LARGE_FILE_BYTES = 16 * 1024 * 1024
# Repartition only if the largest file exceeds this multiple of the average bytes per core.
MIN_REPARTITION_GAIN = 2

HOURLY_GLOB = "????-??-??-{[0-9],1[0-9],2[0-3]}.json.gz"
HOURLY_FILE_PATTERN = r"^....-..-..-(1?\d|2[0-3])\.json\.gz$"
# Both are skipped: temporary files are still being written, and duplicates would load events twice.
TEMPORARY_FILE_PATTERN = r"^[_.]|\.tmp$"
DUPLICATE_FILE_PATTERN = r"(?<=\.gz)\.\d+$"

# Policy for any other file in a day folder: `fail` (default), `read` or `skip`.
OTHER_FILES_SETTING = "spark.forgepulse.otherLakeFiles"

READ_OPTIONS = {
    "lineSep": "\n",
    # Override cluster defaults: a corrupt or missing file must fail the load, not silently drop rows.
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


class UnexpectedFiles(Exception):
    """Raised when a day folder contains non-hourly files that the configured policy does not allow."""


def hourly_file_name(day: Column | str, hour: Column | str) -> Column:
    """Build the file name `YYYY-MM-DD-H.json.gz`, with the hour unpadded."""
    return F.concat(F.concat_ws("-", day, hour), F.lit(".json.gz"))


def lake_path(day: Column | str, file_name: Column | str) -> Column:
    """Build a file's path for the given day, relative to the lake root."""
    return F.concat_ws("/", F.lit("data"), day, file_name)


def lake_day(file_path: Column | str) -> Column:
    """Parse the source date from the name of a file's parent folder."""
    return F.substring_index(F.substring_index(file_path, "/", -2), "/", 1).try_cast(
        "date"
    )


def day_folder(lake: str, day: dt.date) -> str:
    return f"{lake}/data/{day.isoformat()}"


def all_day_folders(lake: str) -> str:
    return f"{lake}/data/????-??-??"


def days_in_lake(
    spark: SparkSession, lake: str, days: Iterable[dt.date]
) -> list[dt.date]:
    """Return the `days` that have a folder. Raise if the lake is empty, as the path is likely wrong."""
    folders = set((Location(spark, lake) / "data").names())
    if not folders:
        raise FileNotFoundError(f"there are no day folders under {lake}/data")
    return [day for day in days if day.isoformat() in folders]


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files or day folders as one row per `line`, with the source file name, date and hour.

    Explicit file paths are always read. Folders are filtered to hourly files; see `files_to_read`.

    Gzip is not splittable, so each file is read by one task and `line_id` increases within it.
    Parsing costs far more than decompression, so lines are repartitioned first when one large
    file would otherwise leave most cores idle.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = files_to_read(spark, paths)
    text_df = spark.read.options(**READ_OPTIONS, pathGlobFilter=HOURLY_GLOB).text(paths)
    lines = _with_source_metadata(text_df)
    if other_paths := [
        path
        for path in files
        if not re.search(HOURLY_FILE_PATTERN, posixpath.basename(path))
    ]:
        escaped_paths = [
            re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in other_paths
        ]
        lines = lines.union(
            _with_source_metadata(
                spark.read.options(**READ_OPTIONS).text(escaped_paths)
            )
        )
    lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    num_cores = spark.sparkContext.defaultParallelism
    sizes = files.values()
    if max(sizes, default=0) > max(
        LARGE_FILE_BYTES, MIN_REPARTITION_GAIN * sum(sizes) / num_cores
    ):
        return lines.repartition(num_cores, "line_id")
    return lines


def files_to_read(spark: SparkSession, paths: Iterable[str]) -> dict[str, int]:
    """Return a path-to-size mapping of the files to read for `paths`. No file is skipped silently.

    Within a folder, temporary files and duplicates of an existing file are logged and skipped.
    Any other non-hourly file, such as one with a zero-padded hour, may be a duplicate and
    raises UnexpectedFiles unless OTHER_FILES_SETTING allows reading or skipping it.
    """
    selected_files, folder_entries = {}, {}
    for pattern in paths:
        for path, size in Location(spark, pattern).glob().items():
            if size is None:
                folder_entries |= Location(spark, path).glob("*")
            elif posixpath.basename(path).startswith(("_", ".")):
                raise UnexpectedFiles(
                    f"Spark cannot read {path}, as its name marks it as hidden"
                )
            else:
                selected_files[path] = size

    policy = _get_other_files_policy(spark)
    skipped = []
    unexpected = []
    for path, size in folder_entries.items():
        file_name = posixpath.basename(path)
        original_path = re.sub(DUPLICATE_FILE_PATTERN, "", path)
        should_read = re.search(HOURLY_FILE_PATTERN, file_name) or (
            policy == "read" and original_path == path
        )
        if re.search(TEMPORARY_FILE_PATTERN, file_name) or (
            original_path != path and folder_entries.get(original_path)
        ):
            skipped.append(path)
        elif should_read and size is not None:
            selected_files[path] = size
        else:
            (skipped if policy == "skip" else unexpected).append(path)
    if unexpected:
        raise UnexpectedFiles(_format_unexpected_files_error(", ".join(unexpected)))
    if skipped:
        log.warning("not reading %s", ", ".join(skipped))
    return selected_files


def stream_lines(spark: SparkSession, lake: str, files_per_batch: int) -> DataFrame:
    """Stream lines from the lake, picking up new files in any day folder.

    Files are selected as in `files_to_read`. An unexpected file raises at startup, or fails the
    micro-batch if it arrives later.
    """
    files_to_read(spark, [all_day_folders(lake)])
    reader = spark.readStream.options(
        **READ_OPTIONS,
        maxFilesPerTrigger=files_per_batch,
        # By default, Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
    )
    file_name = F.col("_metadata.file_name")
    unexpected_file_error = F.raise_error(
        F.format_string(_format_unexpected_files_error("%s"), file_name)
    )
    fallback = {"fail": unexpected_file_error, "read": True, "skip": False}[
        _get_other_files_policy(spark)
    ]
    should_read = F.when(
        file_name.rlike(f"{TEMPORARY_FILE_PATTERN}|{DUPLICATE_FILE_PATTERN}"), False
    )
    should_read = should_read.when(
        file_name.rlike(HOURLY_FILE_PATTERN), True
    ).otherwise(fallback)
    return _with_source_metadata(reader.text(all_day_folders(lake)).where(should_read))


def scan_events(
    spark: SparkSession, paths: str | Sequence[str], schema: str = schemas.EVENT
) -> DataFrame:
    """Parse one nested event per non-blank line. Malformed records become nulls; truncated files fail."""
    return parse_events(read_lines(spark, paths), schema).drop(
        "line_id", "line", "readable"
    )


def scan_day(spark: SparkSession, lake: str, *days: dt.date) -> DataFrame:
    """Read events from the given day folders, regardless of event time. Fail if a folder is missing."""
    return scan_events(spark, [day_folder(lake, day) for day in days])


def _get_other_files_policy(spark: SparkSession) -> str:
    policy = spark.conf.get(OTHER_FILES_SETTING, "fail")
    if policy not in ("fail", "read", "skip"):
        raise ValueError(
            f"{OTHER_FILES_SETTING} must be fail, read or skip, not {policy!r}"
        )
    return policy


def _format_unexpected_files_error(files: str) -> str:
    return f"not an hourly file: {files}; rename it, or set {OTHER_FILES_SETTING} to read or skip"


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    hour = F.substring_index(F.substring_index("_metadata.file_name", "-", -1), ".", 1)
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        lake_day("_metadata.file_path").alias("source_date"),
        hour.try_cast("int").alias("source_hour"),
        F.col("value").alias("line"),
    )
