"""Tests for parsing and flattening JSON events. Inputs are synthetic, many deliberately malformed."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse.functions.events import payload_value
from forgepulse.functions.json_text import with_payload_path
from forgepulse.functions.times import event_day, event_weekday, parse_created_at
from forgepulse.operators.flatten import flatten_events, flatten_lines, parse_events
from forgepulse.operators.rows import create_literal_table
from tests.builders import utc_timestamp, collect_sorted

PUSH_EVENT_JSON = json.dumps(
    {
        "id": "1",
        "type": "PushEvent",
        "actor": {"id": 1, "login": "ci[bot]", "display_login": "ci"},
        "repo": {"id": 3_000_000_000, "name": "acme/api"},
        "payload": {"size": 3, "commits": [{"sha": "a1"}], "ref": None},
        "public": True,
        "created_at": "2015-01-02T00:00:00Z",
        "org": {"id": 7},
        "unknown": 1,
    }
)
NULL_ROW = (None, None, None, None, None, None, None, False, 0)


def make_lines_df(spark, *lines):
    return create_literal_table(spark, [(line,) for line in lines], "line string")


def test_flattens_event_into_nine_columns(spark):
    assert collect_sorted(flatten_lines(make_lines_df(spark, PUSH_EVENT_JSON))) == [
        (
            "1",
            "PushEvent",
            True,
            utc_timestamp("01-02 00:00"),
            "ci[bot]",
            3_000_000_000,
            "api",
            True,
            3,
        )
    ]


@pytest.mark.parametrize(
    "event, column, expected",
    [
        ({"repo": {"name": "a/b/c"}}, "repo_name", "b"),
        ({"repo": {"name": "a/"}}, "repo_name", ""),
        ({"repo": {"name": "bare"}}, "repo_name", None),
        ({"repo": {"id": "n/a", "name": "a/b"}}, "repo_name", "b"),
        ({"repo": {"id": "12"}}, "repo_id", None),
        ({"org": {}}, "org_exists", True),
        ({"org": None}, "org_exists", False),
        ({"org": "withheld"}, "org_exists", False),
        ({"payload": {"size": "4"}, "type": "WatchEvent"}, "count_commits", 4),
        ({"payload": {"size": 2**63 - 1}}, "count_commits", 2**63 - 1),
        ({"payload": {"size": 2**63}}, "count_commits", 0),
        ({"payload": {"size": 2.7}}, "count_commits", 0),
        ({"payload": {"size": -2}}, "count_commits", 0),
        ({"payload": {"commits": [{}, {}]}}, "count_commits", 0),
        ({"id": 17, "public": "yes"}, "id", "17"),
        ({"ID": "1"}, "id", None),
    ],
)
def test_field_edge_cases(spark, event, column, expected):
    assert collect_sorted(
        flatten_lines(make_lines_df(spark, json.dumps(event))), column
    ) == [(expected,)]


def test_malformed_lines_yield_null_rows_and_blank_lines_are_skipped(spark):
    malformed_lines = [
        "junk",
        PUSH_EVENT_JSON[:-1],
        PUSH_EVENT_JSON + PUSH_EVENT_JSON,
        f"[{PUSH_EVENT_JSON},{PUSH_EVENT_JSON}]",
        "[]",
        '{"id":"1"},"x":1',
    ]
    malformed_lines += [
        '{"id":"1"}],"x":[1',
        '{"id":"1"},{}],"_complete":true}',
        f"{PUSH_EVENT_JSON},{PUSH_EVENT_JSON}",
    ]
    df = flatten_lines(make_lines_df(spark, *malformed_lines, "", " \t"))
    assert collect_sorted(df) == [NULL_ROW] * len(malformed_lines)


@pytest.mark.parametrize("number", ["1.50", "1e3", "-0", "-2.5E-7", "1e999", "0", "17"])
def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, number):
    template = (
        r'{"type": "\" 1.0 ", "id": %s, "repo": {"id": -7}, "actor": {"login":%s}}'
    )
    line = template % (number, number)
    df = flatten_lines(make_lines_df(spark, line))
    assert collect_sorted(df, "id", "user_name", "repo_id", "type") == [
        (number, number, -7, '" 1.0 ')
    ]


def test_duplicate_payload_key_uses_last_value_in_both_schemas(spark):
    lines_df = make_lines_df(spark, '{"payload": {"size": 2, "ref": "x", "size": 5}}')
    for flattened_df in (
        flatten_lines(lines_df),
        flatten_events(parse_events(lines_df)),
    ):
        assert collect_sorted(flattened_df, "count_commits") == [(5,)]


def test_payload_path_returns_null_on_type_mismatch(spark):
    tags = ["v1", "1.0", "true", "[x]", 1.0, True, ["x"], {}]
    lines = (
        json.dumps({"id": n, "payload": {"release": {"tag": tag}}})
        for n, tag in enumerate(tags)
    )
    df = with_payload_path(
        parse_events(make_lines_df(spark, *lines)), "tag", "release.tag", "string"
    )
    assert [tag for _, tag in collect_sorted(df, "id", "tag")] == [
        *tags[:4],
        *[None] * 4,
    ]


def test_payload_values_are_strings(spark):
    keys = ("size", "commits", "ref", "Size")
    value_cols = (
        payload_value(F.col("payload"), key).alias(f"v{n}")
        for n, key in enumerate(keys)
    )
    df = parse_events(make_lines_df(spark, PUSH_EVENT_JSON)).select(*value_cols)
    assert collect_sorted(df) == [("3", '[{"sha":"a1"}]', None, None)]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "2015-01-02T00:00:00Z",
            (utc_timestamp("01-02 00:00"), "2015-01-02", "Friday"),
        ),
        (
            "2015-01-02T20:00:00.25-08:00",
            (utc_timestamp("01-03 04:00:00.25"), "2015-01-03", "Saturday"),
        ),
        ("2015-01-02T03:04Z", (utc_timestamp("01-02 03:04"), "2015-01-02", "Friday")),
        (
            "2015-01-02T03:04+01:00",
            (utc_timestamp("01-02 02:04"), "2015-01-02", "Friday"),
        ),
        ("2015-01-02T20:00:00", (None, None, None)),
        ("2015-13-02T20:00:00Z", (None, None, None)),
        ("2015", (None, None, None)),
    ],
)
def test_timestamps_are_normalized_to_utc(spark, text, expected):
    timestamp = parse_created_at(F.col("line"))
    parsed_df = make_lines_df(spark, text).select(
        timestamp, event_day(timestamp), event_weekday(timestamp)
    )
    assert collect_sorted(parsed_df.toDF("instant", "day", "weekday")) == [expected]


JSON_KEYS = st.sampled_from(
    ["id", "actor", "login", "repo", "name", "payload", "size", "org", "public"]
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(JSON_KEYS, children, max_size=3),
)
JSON_OBJECTS = st.dictionaries(JSON_KEYS, JSON_VALUES).map(json.dumps)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        JSON_OBJECTS | JSON_OBJECTS.map(lambda line: line[:-1]), min_size=1, max_size=20
    )
)
def test_each_line_yields_one_row_and_narrow_schema_matches_full_schema(spark, lines):
    rows = collect_sorted(flatten_lines(make_lines_df(spark, *lines)))
    assert len(rows) == len(lines)
    assert all(row[-1] >= 0 and row[-2] is not None for row in rows)
    assert rows == collect_sorted(
        flatten_events(parse_events(make_lines_df(spark, *lines)))
    )
