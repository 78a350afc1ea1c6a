"""Parsing JSON lines into nested events and flattening them into activity rows.

Each step is a projection with no I/O or shuffle, so batch and streaming jobs can share them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.functions.events import (
    count_commits,
    org_exists,
    payload_value,
    repo_id,
    repo_name,
    user_name,
)
from forgepulse.functions.json_text import extract_verbatim_fields, with_parsed_json
from forgepulse.functions.times import parse_created_at

BLANK_LINE_PATTERN = r"^[ \t]*+\r?\z"


def parse_events(lines: DataFrame, schema: str = schemas.EVENT) -> DataFrame:
    """Parse each non-blank `line`, adding the event's fields and a `readable` flag.

    Malformed input never fails the job. A missing or mistyped field becomes null without affecting
    the others; a line that is not a JSON object produces an event with all fields null.
    """
    raw_schema = schema.replace("created_at timestamp", "created_at string")
    line = F.col("line")
    # The prefix check short-circuits, so almost no lines need to be decoded for the regex.
    non_blank = lines.where(line.startswith("{") | ~line.rlike(BLANK_LINE_PATTERN))
    parsed = with_parsed_json(non_blank, "event", line, f"struct<{raw_schema}>")
    fields = extract_verbatim_fields(
        F.col("event"), line, StructType.fromDDL(raw_schema)
    )
    events = parsed.select(
        *lines.columns, *fields, F.col("event").isNotNull().alias("readable")
    )
    return events.withColumn("created_at", parse_created_at(F.col("created_at")))


def flatten_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each event into an activity row, followed by `extra_columns`. No rows are dropped."""
    return events.select(
        "id",
        "type",
        "public",
        "created_at",
        user_name(F.col("actor")).alias("user_name"),
        repo_id(F.col("repo")).alias("repo_id"),
        repo_name(F.col("repo")).alias("repo_name"),
        org_exists(F.col("org")).alias("org_exists"),
        count_commits(F.col("payload")).alias("count_commits"),
        *extra_columns,
    )


def flatten_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each non-blank line to an activity row, parsing only the required fields."""
    return flatten_events(parse_events(lines, schemas.EVENT_CORE), *extra_columns)


def events_of_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter events by type and add `actor_id`, `repo_id` and `action` as top-level columns."""
    return events.where(F.col("type").isin(*event_types)).withColumns(
        {
            "actor_id": F.col("actor.id"),
            "repo_id": repo_id(F.col("repo")),
            "action": payload_value(F.col("payload"), "action"),
        }
    )
