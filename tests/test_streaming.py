"""Test streaming jobs against brute-force results with out-of-order events, restarts and replays."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.operators.rows import create_literal_table
from forgepulse.plans import loads
from forgepulse.sources.lake import stream_lines
from forgepulse.streaming import ingest, matching, sessions, totals
from forgepulse.streaming.runner import CheckpointMismatchError, for_each_batch
from forgepulse.warehouse.compaction import compact
from tests.builders import (
    JAN_1,
    JAN_2,
    JAN_3,
    make_activity,
    utc_timestamp,
    events,
    ids,
    make_event_line,
    stop,
    collect_sorted,
    write_archive,
    write_hourly_file,
)

HOUR = dt.timedelta(hours=1)


def make_event(created_at, event_type=schemas.PUSH, actor=1, repo=1):
    return {
        "id": "1",
        "type": event_type,
        "created_at": created_at,
        "actor": {"id": actor, "login": actor and f"user{actor}"},
        "repo": {"id": repo},
        "payload": {"size": "2", "action": "opened"},
    }


def random_events() -> list[dict]:
    rng = random.Random(3)
    start_times = (utc_timestamp("01-01 22:00"), utc_timestamp("01-08 22:00"))
    timestamps = [
        start + n * HOUR / 2 for start in start_times for n in (0, 1, 3, 4, 9)
    ]
    timestamps += [None, utc_timestamp("01-01").replace(year=2038)]
    event_types = [
        None,
        schemas.PUSH,
        schemas.FORK,
        schemas.PULL_REQUEST,
        *[schemas.STAR] * 2,
    ]
    return [
        make_event(
            rng.choice(timestamps),
            rng.choice(event_types),
            *rng.choices([None, 1, 2], [1, 4, 4], k=2),
        )
        for _ in range(200)
    ]


EVENTS = random_events()
EVENT_BATCHES = [EVENTS[:30], EVENTS[30:]]
TIMESTAMPED_EVENTS = [
    (row["created_at"], row["type"], row["actor"]["id"], row["repo"]["id"])
    for row in EVENTS
    if row["created_at"]
]


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    last_batch_id = max(int(path.name) for path in checkpoint.glob("commits/[0-9]*"))
    for path in (
        checkpoint / f"commits/{last_batch_id}",
        checkpoint / f"commits/.{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, database, tmp_path):
    """Provide a runner that feeds batches to a streaming job and returns its output table.

    The job runs after each batch, then runs again to simulate recovery from a crash.
    """

    def run_job(job, batches):
        table_name = f"{database}.result"
        input_path = str(tmp_path / "in")
        checkpoint = tmp_path / "progress"
        for batch in batches:
            events(spark, *batch).coalesce(2).write.parquet(input_path, mode="append")
            stream_df = spark.readStream.schema(schemas.LAKE_EVENTS).parquet(input_path)
            job(stream_df, table_name, str(checkpoint)).awaitTermination()
            delete_last_commit(checkpoint)
            job(stream_df, table_name, str(checkpoint)).awaitTermination()
        return spark.table(table_name)

    return run_job


def test_each_lake_file_is_loaded_exactly_once(table, tmp_path):
    lake = tmp_path / "lake"
    checkpoint = tmp_path / "progress"

    def run_ingest():
        ingest.load_new_files(
            str(lake), table, str(checkpoint), None, 1
        ).awaitTermination()
        return table.spark.table(table.name)

    write_hourly_file(lake, JAN_2, 0, make_event_line("a"), make_event_line("a"))
    write_hourly_file(lake, JAN_3, 0, make_event_line("b"))
    assert ids(run_ingest()) == ids(run_ingest()) == {"a": 2, "b": 1}
    delete_last_commit(checkpoint)
    month_ago = dt.datetime.now().timestamp() - 30 * 86_400
    os.utime(
        write_hourly_file(lake, JAN_1, 5, make_event_line("late")),
        (month_ago, month_ago),
    )
    assert collect_sorted(run_ingest(), "id", "source_date", "event_date") == [
        *[("a", JAN_2, JAN_2)] * 2,
        ("b", JAN_3, JAN_2),
        ("late", JAN_1, JAN_2),
    ]


def test_batch_loads_streams_and_compaction_share_one_table(
    spark, table, tmp_path, monkeypatch
):
    lake = tmp_path / "lake"

    def run_stream(checkpoint="progress"):
        ingest.load_new_files(
            str(lake), table, str(tmp_path / checkpoint)
        ).awaitTermination()

    write_hourly_file(lake, JAN_2, 0, make_event_line("by batch"))
    loads.load_day(str(lake), table, 2015, 1, 2)
    write_hourly_file(lake, JAN_3, 0, make_event_line("by merge"))
    loads.merge_days(str(lake), table, JAN_3, JAN_3, f"{table.name}_rejected")
    write_hourly_file(lake, JAN_2, 1, make_event_line("by stream"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "_move_in", stop)
        run_stream()
    assert len(compact(table)) == 1
    run_stream()
    delete_last_commit(tmp_path / "progress")
    run_stream()
    run_stream("another checkpoint")
    loads.backfill(str(lake), table, JAN_2, JAN_2)
    assert ids(spark.table(table.name)) == {
        "by batch": 1,
        "by merge": 1,
        "by stream": 1,
    }


def test_stream_fails_on_unexpected_file_added_later(spark, tmp_path):
    hourly_file = write_hourly_file(tmp_path, JAN_2, 0, make_event_line("a"))
    lines_df = stream_lines(spark, str(tmp_path), 10)
    write_archive(hourly_file.with_name("events.json.gz"), [make_event_line("b")])
    query = for_each_batch(
        lines_df, lambda batch_df, _: batch_df.count(), str(tmp_path / "progress"), None
    )
    with pytest.raises(StreamingQueryException, match="events.json.gz"):
        query.awaitTermination()


@pytest.mark.parametrize(
    "job", [sessions.user_sessions, totals.repo_totals, totals.star_bursts]
)
def test_table_rejects_stream_with_different_checkpoint(
    spark, database, deliver, tmp_path, job
):
    deliver(job, [EVENTS[:5]])
    stream_df = spark.readStream.schema(schemas.LAKE_EVENTS).parquet(
        str(tmp_path / "in")
    )
    with pytest.raises(CheckpointMismatchError):
        job(stream_df, f"{database}.result", str(tmp_path / "other"))


def test_skewed_actor_repo_key_is_matched_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(matching, "PULLS_PER_TASK", 10)
    event_types = [schemas.FORK] * 20 + [schemas.PULL_REQUEST] * 200
    rows = [
        (1, 1, event_type, utc_timestamp("01-02") + n * HOUR / 60, 0, True)
        for n, event_type in enumerate(event_types)
    ]
    schema = """
        actor_id bigint, repo_id bigint, type string, created_at timestamp, period bigint,
        is_new boolean
    """
    matches_df = matching.find_new_matches(
        create_literal_table(spark, rows, schema), 86_400
    )
    partition_sizes = [
        size for _, size in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


def test_hourly_activity(deliver):
    counts = Counter(
        (ts.replace(minute=0), event_type)
        for ts, event_type, _, _ in TIMESTAMPED_EVENTS
    )
    expected = [
        (*key, n, 2 * n, n * (key[0] < utc_timestamp("01-02 00:00")))
        for key, n in counts.items()
    ]
    result_df = deliver(totals.hourly_activity, EVENT_BATCHES).drop("month")
    assert Counter(collect_sorted(result_df)) == Counter(expected)


def test_repo_totals(deliver):
    expected = []
    for repo in (1, 2):
        type_counts = Counter(
            row["type"] for row in EVENTS if row["repo"]["id"] == repo
        )
        last_event_at = max(
            ts for ts, _, _, event_repo in TIMESTAMPED_EVENTS if event_repo == repo
        )
        n = type_counts.total()
        expected.append(
            (
                repo,
                n,
                2 * n,
                type_counts[schemas.STAR],
                type_counts[schemas.FORK],
                last_event_at,
            )
        )
    assert collect_sorted(deliver(totals.repo_totals, EVENT_BATCHES)) == expected


def test_star_bursts(deliver):
    window_counts = Counter(
        (repo, ts.replace(minute=0) - offset * HOUR)
        for ts, event_type, _, repo in TIMESTAMPED_EVENTS
        for offset in range(6)
        if event_type == schemas.STAR and repo
    )
    expected = [
        (repo, start, start + 6 * HOUR, n)
        for (repo, start), n in window_counts.items()
        if n >= 5
    ]
    assert expected
    assert collect_sorted(
        deliver(totals.star_bursts, EVENT_BATCHES).drop("month")
    ) == sorted(expected)


def test_new_contributors(spark, deliver):
    history_df = make_activity(
        spark,
        {"type": schemas.PUSH, "repo_id": 1, "user_name": "user1"},
        {"type": schemas.STAR, "repo_id": 2, "user_name": "user1"},
        created_at=utc_timestamp("01-01"),
    )
    contribution_times = defaultdict(list)
    for ts, event_type, actor, repo in TIMESTAMPED_EVENTS:
        if (
            event_type in schemas.CONTRIBUTION_TYPES
            and actor
            and repo
            and (actor, repo) != (1, 1)
        ):
            contribution_times[repo, f"user{actor}"].append(ts)
    result_df = deliver(
        lambda df, *args: totals.new_contributors(df, history_df, *args), EVENT_BATCHES
    )
    assert collect_sorted(result_df) == sorted(
        (*key, min(times), len(times)) for key, times in contribution_times.items()
    )


def test_deduplication(deliver):
    result_df = deliver(
        ingest.deduplicate_events, [EVENTS[:90], [*EVENTS, {"id": None}]]
    )
    expected = {
        (e["created_at"], e["type"], e["actor"]["login"], e["repo"]["id"])
        for e in EVENTS
    }
    rows = collect_sorted(result_df, "created_at", "type", "user_name", "repo_id")
    assert Counter(rows) == Counter(expected)


def test_matches_forks_to_pull_requests(deliver):
    expected = {
        (actor, repo, forked_at, opened_at, (opened_at - forked_at).total_seconds())
        for forked_at, event_type, actor, repo in TIMESTAMPED_EVENTS
        for opened_at, *pr_fields in TIMESTAMPED_EVENTS
        if event_type == schemas.FORK
        and actor
        and repo
        and pr_fields == [schemas.PULL_REQUEST, actor, repo]
        if forked_at <= opened_at <= forked_at + 168 * HOUR
    }
    assert {0, 168 * 3600} <= {match[-1] for match in expected}
    result_df = deliver(matching.fork_to_pull_request, EVENT_BATCHES)
    assert collect_sorted(result_df.drop("period")) == sorted(expected)


def test_late_event_merges_sessions_across_midnight(deliver):
    initial_times = ["01-01 23:40", "01-02 00:40", "01-02 01:10:01", "03-01 12:00"]
    result_df = deliver(
        sessions.user_sessions,
        [
            [make_event(utc_timestamp(time)) for time in initial_times],
            [make_event(None), make_event(utc_timestamp("01-02 01:00"), actor=None)],
            [
                make_event(utc_timestamp("01-02 00:10")),
                make_event(utc_timestamp("01-02 00:10"), actor=2),
            ],
        ],
    )
    assert collect_sorted(
        result_df, "actor_id", "started_at", "ended_at", "events", "commits"
    ) == [
        (1, utc_timestamp("01-01 23:40"), utc_timestamp("01-02 00:40"), 3, 6),
        (1, utc_timestamp("01-02 01:10:01"), utc_timestamp("01-02 01:10:01"), 1, 2),
        (1, utc_timestamp("03-01 12:00"), utc_timestamp("03-01 12:00"), 1, 2),
        (2, utc_timestamp("01-02 00:10"), utc_timestamp("01-02 00:10"), 1, 2),
    ]


def test_late_event_is_added_to_multi_day_session(deliver):
    session_events = [
        make_event(utc_timestamp("01-01") + n * HOUR / 2) for n in range(48 * 6 + 1)
    ]
    result_df = deliver(
        sessions.user_sessions,
        [session_events, [make_event(utc_timestamp("01-04 12:01"))]],
    )
    assert collect_sorted(result_df, "started_at", "ended_at", "events") == [
        (utc_timestamp("01-01"), utc_timestamp("01-07"), 290)
    ]
