"""Profiles of the source data, including fields that the fixed schema silently drops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.functions.json_text import with_parsed_json
from forgepulse.operators import measures

# Matches the contents of a well-formed JSON string, without the quotes.
JSON_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
# Group 1 captures a whole key; groups 2 and 3 capture the quotes around any other string.
JSON_KEY_OR_STRING_PATTERN = (
    rf'("{JSON_STRING_BODY_PATTERN}"\s*:)|("){JSON_STRING_BODY_PATTERN}(")'
)


def profile_file_contents(lines_df: DataFrame) -> DataFrame:
    """Count each file's `lines`, including blank ones, and their `text_bytes` in UTF-8."""
    return lines_df.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("line")).alias("text_bytes")
    )


def field_coverage(events: DataFrame) -> DataFrame:
    """Return the event count and each field's non-null count per file."""
    fields = StructType.fromDDL(schemas.EVENT).names
    non_null_counts = (F.count(field).alias(f"with_{field}") for field in fields)
    return events.groupBy("file_name").agg(measures.events(), *non_null_counts)


def raw_field_drift(lines_df: DataFrame) -> DataFrame:
    """Return the line count and source date range per top-level field and JSON type.

    Parsed as text, the string "3" and the number 3 are indistinguishable. String values are
    therefore emptied before parsing, so a value's first character identifies its type.
    """
    masked_json = F.regexp_replace("line", JSON_KEY_OR_STRING_PATTERN, "$1$2$3")
    fields_df = with_parsed_json(
        lines_df, "fields", masked_json, "map<string, string>"
    ).select(
        "source_date",
        F.reverse(F.map_keys("fields")).alias("last_to_first"),
        F.posexplode("fields").alias("position", "field", "value"),
    )
    # For duplicate keys in a line, keep the last value, as a JSON reader would.
    last_position = F.size("last_to_first") - F.array_position(
        "last_to_first", F.col("field")
    )
    first_char = F.substring("value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        fields_df.where(F.col("position") == last_position)
        .groupBy("field", json_type.alias("kind"))
        .agg(
            F.count("*").alias("lines"),
            F.min("source_date").alias("first_date"),
            F.max("source_date").alias("last_date"),
        )
        .withColumn(
            "in_schema", F.col("field").isin(StructType.fromDDL(schemas.EVENT).names)
        )
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Profile coverage, nulls, maximum length and source date range per event type and payload key.

    Each event also gets a sentinel entry with a null key, which no payload can contain, so a
    single scan counts both the keys and the events of each type.
    """
    sentinel = F.array(F.lit(None).cast("struct<key: string, value: string>"))
    entries = F.ifnull(F.concat(F.map_entries("payload"), sentinel), sentinel)
    key_stats_df = (
        events.select("type", "source_date", F.inline(entries))
        .groupBy("type", F.col("key").alias("payload_key"))
        .agg(
            measures.events(),
            F.count_if(F.isnull("value")).alias("null_values"),
            F.max(F.length("value")).alias("max_length"),
            F.min("source_date").alias("first_date"),
            F.max("source_date").alias("last_date"),
        )
    )
    type_total = F.max(F.when(F.isnull("payload_key"), F.col("events")))
    return key_stats_df.select(
        "type",
        "payload_key",
        "events",
        "null_values",
        (F.col("events") / type_total.over(Window.partitionBy("type"))).alias(
            "coverage"
        ),
        "max_length",
        "first_date",
        "last_date",
    ).where(F.col("payload_key").isNotNull())
