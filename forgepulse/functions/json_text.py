"""Strict JSON parsing against a declared schema."""

import secrets
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from forgepulse.functions.events import payload_value

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The envelope's key and end marker. It is random so that input cannot spoof the envelope.
SENTINEL = f"_{secrets.token_hex(8)}"

# Matches a number the parser may have normalized, within a space-delimited list of values.
NORMALIZED_NUMBER_PATTERN = r" -?(0|\d+\.\d+(E-?\d+)?|.?-?Infinity.?) "
# Captures the text up to the next unquoted number that is not a plain integer, then that number.
NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0\b)-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    """Add `text` parsed as `data_type`, or null unless it is exactly one JSON value of that type.

    A field with the wrong type becomes null without affecting other fields. On its own, from_json
    accepts trailing garbage and keeps the fields before a syntax error, so the text is parsed as
    the first element of an array and is only valid if the second element is the sentinel.
    `data_type` must contain a string type to carry the sentinel.
    """
    values = F.col(SENTINEL)
    sentinel_json, sentinel_col = _build_sentinel_json(
        DataType.fromDDL(data_type), F.get(values, 1)
    )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{SENTINEL}":['),
            text,
            F.lit(f',{sentinel_json}],"_complete":true}}'),
        ),
        f"{SENTINEL} array<{data_type}>, _complete boolean",
        STRICT_JSON_OPTIONS,
    )
    # The generator blocks predicate pushdown, so the text is parsed only once.
    parsed_df = df.select("*", F.inline(F.array(envelope)))
    value = F.when(F.col("_complete") & (sentinel_col == SENTINEL), F.get(values, 0))
    return parsed_df.withColumn(output_col, value).drop(SENTINEL, "_complete")


def extract_verbatim_fields(
    value: Column, text: Column, schema: StructType
) -> list[Column]:
    """Return the fields of the struct `value` parsed from `text`, preserving number formatting.

    In a string field, the parser normalizes `1.50` to `1.5`. The rare text that may be affected
    is reparsed with those numbers quoted. Duplicate map keys keep their last value, consistent
    with duplicate struct fields.
    """
    reparsed = F.from_json(
        F.regexp_replace(text, NEXT_NUMBER_PATTERN, '$1"$2"'),
        schema,
        STRICT_JSON_OPTIONS,
    )
    columns = []
    for field in schema:
        column = value[field.name]
        if isinstance(field.dataType, MapType):
            column = _deduplicate_keys(column)
        elif string_cols := list(_iter_string_fields(column, field.dataType)):
            first_chars = F.concat(
                *(F.ifnull(F.left(col, F.lit(1)), F.lit("")) for col in string_cols)
            )
            joined_values = F.concat_ws(" ", F.lit(""), *string_cols, F.lit(""))
            needs_reparse = first_chars.rlike('[\\d"-]') & joined_values.rlike(
                NORMALIZED_NUMBER_PATTERN
            )
            column = F.when(needs_reparse, reparsed[field.name]).otherwise(column)
        columns.append(column.alias(field.name))
    return columns


def with_payload_path(
    events: DataFrame, output_col: str, path: str, data_type: str
) -> DataFrame:
    """Add a column with the payload value at a dotted path, such as `issue.number`.

    The value is null if the path is missing, the JSON is malformed or the type does not match.
    """
    key, *fields = path.split(".")
    text = payload_value(F.col("payload"), key)
    value = F.col(".".join([output_col, *fields]))

    def build_nested_schema(ddl: str) -> str:
        for field in reversed(fields):
            ddl = f"struct<{SENTINEL} string, `{field}` {ddl}>"
        return ddl

    if data_type == "string":
        # The parser coerces any value to a string, so check the type of values that look like JSON.
        variant = F.from_json(text, build_nested_schema("variant"), STRICT_JSON_OPTIONS)
        for field in fields:
            variant = variant[field]
        looks_like_json = value.rlike(r"^([-\d{\[]|true$|false$)")
        value = F.when(
            ~looks_like_json | (F.schema_of_variant(variant) == "STRING"), value
        )
    return with_parsed_json(
        events, output_col, text, build_nested_schema(data_type)
    ).withColumn(output_col, value)


def _build_sentinel_json(
    data_type: DataType, value: Column
) -> tuple[str, Column] | None:
    """Return JSON of `data_type` holding the sentinel, and a column extracting it from `value`."""
    if isinstance(data_type, StringType):
        return f'"{SENTINEL}"', value
    if isinstance(data_type, ArrayType):
        candidates = [("[", data_type.elementType, F.get(value, 0), "]")]
    elif isinstance(data_type, MapType):
        candidates = [('{"":', data_type.valueType, value[""], "}")]
    elif isinstance(data_type, StructType):
        candidates = [
            (f'{{"{field.name}":', field.dataType, value[field.name], "}")
            for field in data_type
        ]
    else:
        candidates = []
    for prefix, inner_type, inner_value, suffix in candidates:
        if inner := _build_sentinel_json(inner_type, inner_value):
            return prefix + inner[0] + suffix, inner[1]
    return None


def _iter_string_fields(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StringType):
        yield value
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_fields(value[field.name], field.dataType)


def _deduplicate_keys(map_col: Column) -> Column:
    keys = F.map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry.key) == F.size(keys) - index

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(map_col), is_last_occurrence)
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(map_col)
