"""Tests for purging private events from the table and synthetic lake files, one deliberately corrupt."""

import gzip

import pytest

from forgepulse.plans import loads
from forgepulse.plans.purge import UnpurgedFiles, purge_private_events
from tests.builders import (
    JAN_1,
    JAN_2,
    SimulatedCrash,
    truncate_file,
    get_file_mtimes,
    get_table_path,
    ids,
    make_event_line,
    stop,
    collect_sorted,
    write_archive,
    write_hourly_file,
)

PRIVATE_LINE = '{"id": "secret", "p\\u0075blic" : false}'
RETAINED_LINES = [
    '{"id": "text", "public": "false"}\r',
    "",
    '{"public": false',
    '{"org": {"public": false}}',
]


def test_purge_removes_only_private_events_from_lake_and_table(
    table, tmp_path, monkeypatch
):
    write_hourly_file(tmp_path, JAN_1, 0, make_event_line("clean"))
    mixed_file = write_hourly_file(
        tmp_path, JAN_2, 0, f"\ufeff{PRIVATE_LINE}", *RETAINED_LINES, PRIVATE_LINE
    )
    private_file = write_hourly_file(tmp_path, JAN_2, 1, PRIVATE_LINE)
    duplicate_file = write_archive(
        private_file.with_name(f"{private_file.name}.1"), [PRIVATE_LINE]
    )
    lake = str(tmp_path)
    loads.backfill(lake, table, JAN_1, JAN_2)

    def get_first_day_mtimes():
        return get_file_mtimes(tmp_path, "data/*-01/*"), get_file_mtimes(
            get_table_path(table), "*=2015-01-01/**/*"
        )

    mtimes_before = get_first_day_mtimes()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "replace_partitions", lambda *_, **__: stop())
        purge_private_events(lake, table)
    assert collect_sorted(purge_private_events(lake, table).where("removed > 0")) == [
        ("table", JAN_2, 3)
    ]

    assert get_first_day_mtimes() == mtimes_before
    assert gzip.decompress(mixed_file.read_bytes()).decode().split("\n") == [
        *RETAINED_LINES,
        "",
    ]
    assert (
        gzip.decompress(private_file.read_bytes())
        == gzip.decompress(duplicate_file.read_bytes())
        == b""
    )
    assert len(get_file_mtimes(tmp_path)) == 4 and not table.abandoned_work()
    for _ in range(2):
        assert ids(table.read()) == {"clean": 1, "text": 1, None: 2}
        loads.reload_day(lake, table, JAN_2)


def test_purge_reports_corrupt_file_and_leaves_it_unchanged(table, tmp_path):
    valid_file, corrupt_file = (
        write_hourly_file(tmp_path, JAN_2, hour, PRIVATE_LINE) for hour in (0, 1)
    )
    truncate_file(corrupt_file)
    bytes_before = corrupt_file.read_bytes()
    with pytest.raises(UnpurgedFiles, match=corrupt_file.name):
        purge_private_events(str(tmp_path), table)
    assert (gzip.decompress(valid_file.read_bytes()), corrupt_file.read_bytes()) == (
        b"",
        bytes_before,
    )
