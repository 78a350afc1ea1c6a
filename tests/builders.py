"""Helpers for building synthetic test DataFrames and files."""

import datetime as dt
import gzip
import json
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.operators.rows import create_literal_table
from forgepulse.warehouse.table import Table

JAN_1, JAN_2, JAN_3, JAN_4 = (dt.date(2015, 1, day) for day in (1, 2, 3, 4))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


def utc_timestamp(text: str) -> dt.datetime:
    """Parse a string such as `01-02 13:30` as a UTC timestamp in 2015."""
    return dt.datetime.fromisoformat(f"2015-{text}").replace(tzinfo=dt.UTC)


def make_dataframe(
    spark: SparkSession, schema: str, rows: list[dict], **defaults
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    values = ([(defaults | row).get(name) for name in column_names] for row in rows)
    return create_literal_table(spark, values, schema)


def make_activity(spark: SparkSession, *rows: dict, **defaults) -> DataFrame:
    required = {"org_exists": False, "count_commits": 0, "source_date": JAN_2}
    return make_dataframe(
        spark, schemas.ACTIVITY_HISTORY, list(rows), **required | defaults
    )


def events(spark: SparkSession, *rows: dict, **defaults) -> DataFrame:
    required = {"source_date": JAN_2, "source_hour": 0}
    return make_dataframe(spark, schemas.LAKE_EVENTS, list(rows), **required | defaults)


def make_event_line(event_id: str, created_at: str = "2015-01-02T12:00:00Z") -> str:
    return json.dumps(
        {
            "id": event_id,
            "type": "PushEvent",
            "actor": {"id": 1, "login": "ann"},
            "repo": {"id": 10, "name": "acme/api"},
            "payload": {"size": 2},
            "created_at": created_at,
        }
    )


def write_archive(path: Path, lines: list[str]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


def write_hourly_file(lake_dir: Path, day: dt.date, hour: int, *lines: str) -> Path:
    return write_archive(lake_dir / f"data/{day}/{day}-{hour}.json.gz", list(lines))


def write_source_day(source_dir: Path, day: dt.date) -> None:
    for hour in range(24):
        event = make_event_line(f"{day}/{hour}", f"{day}T{hour:02}:30:00Z")
        write_archive(source_dir / f"{day}-{hour}.json.gz", [event])


def truncate_file(path: Path) -> None:
    content = path.read_bytes()
    path.write_bytes(content[: len(content) // 2])


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps comparable to `utc_timestamp` values."""
    arrow_table = rows.select(*columns or rows.columns).toArrow()
    return sorted(
        (tuple(row.values()) for row in arrow_table.to_pylist()), key=_nulls_first
    )


def ids(rows: DataFrame) -> Counter:
    return Counter(row.id for row in rows.select("id").collect())


def get_table_path(table: Table) -> Path:
    return Path(unquote(urlparse(table.location.uri).path))


def unregister_partition(table: Table, day: dt.date) -> None:
    """Drop the catalog partition whose source and event dates are `day`, keeping its files."""
    partition_spec = f"source_date = '{day}', event_date = '{day}'"
    table.spark.sql(f"ALTER TABLE {table.name} DROP PARTITION ({partition_spec})")


def get_file_mtimes(directory: Path, pattern: str = "**/*") -> dict[Path, int]:
    """Map each matching file to its modification time so that tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.glob(pattern)
        if path.is_file()
    }


def _nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]
