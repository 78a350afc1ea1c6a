"""Generators for a small, fully synthetic test dataset with many edge cases.

Values are sampled from short lists so that nulls, ties, duplicates and boundary values are common,
and some of the JSON is deliberately malformed.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse import schemas

SCHEMAS = {
    "activity_history": schemas.ACTIVITY_HISTORY,
    "lake_events": schemas.LAKE_EVENTS,
    "event_lines": schemas.EVENT_LINES,
    "lake_files": schemas.LAKE_FILES,
}

# The last two names sort one way by code point and the other way in UTF-16.
USERS = [
    None,
    "",
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    "[bot]x",
    *["ci[bot]"] * 5,
    "Ａ",
    "\U0001f600",
]
ACTORS = [None, 1, 1, 1, 2, 3, 2**40]
REPOS = [None, -4, 0, 2, 3, 5, 8, 13, 21, 34, 2**40, *[501] * 5]
NAMES = [None, "", "api", "api", "API", "Ａ", "\U0001f600"]
TYPES = [
    *[
        None,
        "",
        "pushevent",
        "PushEvent ",
        schemas.RELEASE,
        schemas.CREATE,
        schemas.DELETE,
    ],
    *[schemas.PUSH, schemas.STAR, schemas.FORK, schemas.ISSUE_COMMENT] * 2,
    *[schemas.PULL_REQUEST, schemas.ISSUE] * 3,
]
PAYLOAD_VALUES = {
    "size": [None, "", "0", "1", "3", "-2", "2.7", "many", "2147483653", "9" * 20],
    "action": [
        None,
        "opened",
        "opened",
        "opened",
        "closed",
        "closed",
        "reopened",
        "Opened",
    ],
    "number": [None, "1", "1", "2", "1.0", "one"],
    "ref": [
        None,
        "",
        "main",
        "refs/heads/main",
        "refs/heads/refs/heads/x",
        "refs/tags/v1",
    ],
    "ref_type": ["branch", "branch", "branch", "tag"],
    "issue": [
        None,
        *['{"number":1}', '{"number": 2}'] * 3,
        '{"number":"1"}',
        '{"number":1,',
        "[]",
    ],
    "release": [
        None,
        '{"tag_name":"v9"}',
        '{"tag_name":"v10"}',
        '{"tag_name":null}',
        "junk",
    ],
    "pull_request": [
        '{"merged":true,"base":{"repo":{"language":"K\\u00f6"}}}',
        '{"merged":false,"base":{"repo":{"language":"C"}}}',
        '{"merged":"true","base":{"repo":{"language":""}}}',
        '{"base":"main"}',
        '{"merged":true',
    ],
    "forkee": [
        *(
            json.dumps({"id": fork_id})
            for fork_id in (2, 3, 13, 21, 55, 89, 2**40, "3", 1.5)
        ),
        "{",
    ],
    "commits": [
        None,
        "[]",
        '[{"sha":"a","author":{"email":"a@x.example"},"message":"\\"a\\"\\r\\nb","distinct":true}]',
        '[{"sha":"a"},null,7,{"author":"x","distinct":"yes","message":"\\ud83d\\ude00"}]',
        '{"sha":"a"}',
        '[{"sha":"a"},{"sha',
    ],
}
FIELD_VALUES = {
    "type": [None, "", "PushEvent", "PushEvent", "WatchEvent", 7],
    "actor": [
        {"id": 1, "login": "ann"},
        {"id": "x", "login": "bo"},
        {"login": ""},
        {},
        "withheld",
    ],
    "repo": [
        *({"id": 2**40, "name": name} for name in ("o/api", "a/b/c", "a/", "bare")),
        {"id": "n/a", "name": "o/api"},
        {"id": 2**70},
        [],
    ],
    "payload": [
        {"size": 3, "a": {"b": [1]}},
        {"size": "4"},
        {"size": 2.7, "B": None},
        {},
        "gone",
    ],
    "public": [True, False, "yes"],
    "created_at": [
        "2015-01-02T23:59:59Z",
        "2015-01-02T20:00:00-08:00",
        "2015-01-05T00:00:00.250+05:30",
        "2015-01-02T10:00:00",
        "2015-02-30T00:00:00Z",
        1420070400,
    ],
    "org": [None, {}, {"id": 7, "login": "acme"}, "withheld"],
    "Extra": [None, 2, "2", 'a":', "{}", [], 1.5, False, "true"],
}
MALFORMED_LINES = [
    "",
    " \t",
    "}",
    "null",
    "12",
    "[]",
    '[{"id":"1"},{"id":"2"}]',
    '{"id":"1"} and more',
    '{"id":"1"}{"id":"2"}',
    '{"id":"1","repo":{"id":12x}}',
    '{"id":"bad \\q escape"}',
    "{'id':'1'}",
    '{"Extra":1,"Extra":"last","payload":{"a":1,"a":2}}',
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    history_dates = [
        dt.date(2015, 1, 5) + dt.timedelta(n) for n in (0, 1, 2, 6, 7, 14, 62, 88, 90)
    ]
    lake_dates = [dt.date(2015, 4, 6) + dt.timedelta(n) for n in (0, 1, 7, 25)]
    return _write_tables(
        output_dir,
        {
            "activity_history": _with_duplicates(
                rng, [_random_activity_row(rng, history_dates) for _ in range(700)]
            ),
            "lake_events": _with_duplicates(
                rng, [_random_event(rng, lake_dates) for _ in range(900)]
            ),
            "event_lines": _random_event_lines(rng),
            "lake_files": _make_lake_listing(),
        },
    )


def write_empty_dataset(output_dir: Path) -> str:
    return _write_tables(output_dir, {name: [] for name in SCHEMAS})


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 40


def _random_timestamp(
    rng: random.Random, date: dt.date, dates: list[dt.date]
) -> dt.datetime | None:
    choices = [
        date,
        rng.choice(dates),
        dt.date(1969, 12, 31),
        dt.date(2038, 1, 19),
        None,
    ]
    date = rng.choices(choices, [80, 14, 1, 1, 4])[0]
    if date is None:
        return None
    return dt.datetime.combine(date, dt.time(), dt.UTC) + dt.timedelta(
        minutes=30 * rng.choice([0, 1, 2, 3, 4, 46, 47]),
        microseconds=rng.choice([0, 0, 0, 1, 999_999, 900_000_000]),
    )


def _random_common_fields(rng: random.Random, dates: list[dt.date]) -> dict:
    source_date = rng.choice(dates)
    return {
        "id": str(rng.randrange(600)) if rng.random() < 0.95 else None,
        "type": rng.choice(TYPES),
        "public": rng.choice([None, False, True]),
        "created_at": _random_timestamp(rng, source_date, dates),
        "source_date": source_date,
    }


def _random_activity_row(rng: random.Random, dates: list[dt.date]) -> dict:
    return _random_common_fields(rng, dates) | {
        "user_name": rng.choice(USERS),
        "repo_id": rng.choice(REPOS),
        "repo_name": rng.choice(NAMES),
        "org_exists": rng.random() < 0.5,
        "count_commits": rng.choices(
            [0, 1, 2, 3, 8, 2**53 - 1], [40, 30, 15, 10, 4, 1]
        )[0],
    }


def _random_event(rng: random.Random, dates: list[dt.date]) -> dict:
    def maybe_null(value):
        return value if rng.random() < 0.95 else None

    payload = {
        key: rng.choice(values)
        for key, values in PAYLOAD_VALUES.items()
        if maybe_null(key)
    }
    return _random_common_fields(rng, dates) | {
        "actor": maybe_null({"id": rng.choice(ACTORS), "login": rng.choice(USERS)}),
        "repo": maybe_null(
            {"id": rng.choice(REPOS), "name": rng.choice([None, "a", "a/", "a/b/c"])}
        ),
        "payload": maybe_null(payload),
        "org": maybe_null(
            {"id": rng.choice([None, 7, 8, 9]), "login": rng.choice(NAMES)}
        ),
        "source_hour": rng.choice([0, 1, 23]),
    }


def _random_line(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_LINES)
    fields = {"id": [None, 17, *[str(rng.randrange(600))] * 6], **FIELD_VALUES}
    event = {
        key: rng.choice(values) for key, values in fields.items() if rng.random() < 0.95
    }
    text = json.dumps(event, sort_keys=rng.random() < 0.5)
    return rng.choices([text, f" {text}\t", text[: len(text) // 2]], [16, 2, 1])[0]


def _random_event_lines(rng: random.Random) -> list[dict]:
    hours = [(dt.date(2015, 1, day), hour) for day in range(1, 7) for hour in range(24)]
    hours = [
        hour for hour in hours if hour not in [(dt.date(2015, 1, 3), h) for h in (7, 8)]
    ]
    return [
        {
            "line_id": line_id,
            "source_date": date,
            "source_hour": hour,
            "line": _random_line(rng),
        }
        for line_id, (date, hour) in enumerate(hours * 3)
    ]


def _make_lake_listing() -> list[dict]:
    sizes = {
        "data/2015-01-03/2015-01-03-6.json.gz": 10,
        "data/2015-01-03/2015-01-03-6.json.gz.1": 10,
        "data/2015-01-03/2015-01-03-07.json.gz": 10,
        "data/2015-01-03/2015-01-03-8.json.gz": 0,
        "data/2015-01-03/_2015-01-03-8.json.gz.tmp": 5,
        "data/2015-01-04/2015-01-03-9.json.gz": 10,
        "data/2015-01-03/2015-01-03-10.JSON.GZ": 10,
        "data/notes.txt": 1,
        "code/job.py": 1,
    }
    modified_at = dt.datetime(2015, 1, 4, 0, 5, tzinfo=dt.UTC)
    return [
        {"file_path": path, "size_bytes": sizes[path], "modified_at": modified_at}
        for path in sizes
    ]
