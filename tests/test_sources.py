"""Tests for manifests, file landing and scans on synthetic files, some deliberately corrupt."""

import datetime as dt
import gzip
import io
import urllib.error
import urllib.request

import pytest
from pyspark.errors import AnalysisException, PythonException

from forgepulse.session import session_settings
from forgepulse.sources.file_tasks import land_file
from forgepulse.sources.lake import (
    OTHER_FILES_SETTING,
    UnexpectedFiles,
    scan_day,
    scan_events,
)
from forgepulse.sources.landing import land_files, list_lake, verify_lake_files
from forgepulse.sources.manifest import build_hourly_manifest, missing_hours
from tests.builders import (
    JAN_2,
    JAN_3,
    truncate_file,
    get_file_mtimes,
    ids,
    make_event_line,
    collect_sorted,
    write_archive,
    write_hourly_file,
    write_source_day,
)


def test_manifest_covers_leap_day_with_unpadded_hours(spark):
    manifest = build_hourly_manifest(
        spark, dt.date(2016, 2, 28), dt.date(2016, 3, 1), "http://x.example"
    )
    assert manifest.count() == 72
    assert ("http://x.example/2016-02-29-7.json.gz",) in collect_sorted(manifest, "url")


def test_manifest_respects_hour_bounds(spark):
    assert collect_sorted(
        build_hourly_manifest(spark, JAN_2, JAN_2, "u", 3, 4), "hour"
    ) == [(3,), (4,)]


@pytest.mark.parametrize(
    "days, hours",
    [((JAN_3, JAN_2), (0, 23)), ((JAN_2, JAN_2), (5, 3)), ((JAN_2, JAN_2), (0, 24))],
)
def test_manifest_rejects_invalid_ranges(spark, days, hours):
    with pytest.raises(ValueError):
        build_hourly_manifest(spark, *days, "u", *hours)


def test_landing_copies_files_reports_gaps_and_is_idempotent(spark, tmp_path):
    source = tmp_path / "source"
    lake = tmp_path / "the lake"
    write_source_day(source, JAN_2)
    (source / "2015-01-02-7.json.gz").unlink()
    (source / "2015-01-02-9.json.gz").write_bytes(b"")
    manifest = build_hourly_manifest(spark, JAN_2, JAN_2, source.as_uri())

    report_df = land_files(manifest, str(lake))

    assert collect_sorted(
        report_df.where("status <> 'landed'"), "file_name", "status", "bytes"
    ) == [
        ("2015-01-02-7.json.gz", "missing", 0),
        ("2015-01-02-9.json.gz", "empty", 0),
    ]
    landed_mtimes = get_file_mtimes(lake)
    assert [path.name for path in lake.iterdir()] == ["data"]
    assert {path.parent for path in landed_mtimes} == {lake / "data/2015-01-02"}
    assert len(landed_mtimes) == 22
    assert all(
        path.read_bytes() == (source / path.name).read_bytes() for path in landed_mtimes
    )
    assert collect_sorted(land_files(manifest, str(lake))) == collect_sorted(report_df)
    assert get_file_mtimes(lake) == landed_mtimes


def test_failed_landing_leaves_no_staging_files(spark, tmp_path):
    manifest = build_hourly_manifest(spark, JAN_2, JAN_2, "nowhere://files")
    with pytest.raises(PythonException):
        land_files(manifest, str(tmp_path))
    assert not any(tmp_path.iterdir())


def land_over_http(monkeypatch, tmp_path, status=200, body=b"", announced=None):
    """Land one file from a mocked HTTP response and return its landing status and size."""

    def fake_urlopen(url, timeout):
        if status != 200:
            raise urllib.error.HTTPError(url, status, "", None, None)
        response = io.BytesIO(body)
        response.length = announced
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    lake = staging = tmp_path.as_uri()
    ((_, landing_status, size),) = land_file(
        lake, staging, "https://x.example/f", "data/f"
    )
    return landing_status, size


def test_successful_download_writes_file_to_lake(monkeypatch, tmp_path):
    assert land_over_http(monkeypatch, tmp_path, body=b"abc", announced=3) == (
        "landed",
        3,
    )
    assert (tmp_path / "data/f").read_bytes() == b"abc"


def test_http_404_is_reported_as_missing(monkeypatch, tmp_path):
    assert land_over_http(monkeypatch, tmp_path, status=404) == ("missing", 0)


@pytest.mark.parametrize("answer", [{"status": 503}, {"body": b"ab", "announced": 3}])
def test_failed_download_raises_without_publishing_file(monkeypatch, tmp_path, answer):
    with pytest.raises(OSError):
        land_over_http(monkeypatch, tmp_path, **answer)
    assert not (tmp_path / "data").exists()


def test_finds_missing_hours_in_lake_listing(spark, tmp_path):
    write_hourly_file(tmp_path, JAN_2, 0, make_event_line("1"))
    write_hourly_file(tmp_path, JAN_2, 1).write_bytes(b"")
    write_archive(
        tmp_path / "data/2015-01-02/2015-01-02-02.json.gz", [make_event_line("2")]
    )
    manifest = build_hourly_manifest(spark, JAN_2, JAN_2, "u", 0, 2)
    gaps_df = missing_hours(manifest, list_lake(spark, str(tmp_path), [JAN_2, JAN_3]))
    assert collect_sorted(gaps_df, "hour", "problem") == [(1, "empty"), (2, "absent")]


def test_verification_reads_every_file_to_eof(spark, tmp_path):
    write_hourly_file(tmp_path, JAN_2, 0, make_event_line("1"), "", "not JSON")
    truncate_file(write_hourly_file(tmp_path, JAN_2, 1, make_event_line("2")))
    write_hourly_file(tmp_path, JAN_2, 2).write_bytes(
        gzip.compress(b"a\n") + gzip.compress(b"no break")
    )
    write_hourly_file(tmp_path, JAN_2, 3).write_bytes(
        gzip.compress(b"wrong checksum")[:-8] + bytes(8)
    )
    write_hourly_file(tmp_path, JAN_2, 4).write_bytes(b"")
    write_archive(tmp_path / "data/2015-01-02/copy #1 100%.json.gz", ["a"])
    assert [
        row[1:] for row in collect_sorted(verify_lake_files(spark, str(tmp_path)))
    ] == [
        ("ok", 3),
        ("corrupt", None),
        ("ok", 2),
        ("corrupt", None),
        ("corrupt", None),
        ("ok", 1),
    ]


def test_scan_selects_day_by_directory_and_logs_skipped_files(spark, tmp_path, caplog):
    hourly_file = write_hourly_file(
        tmp_path, JAN_2, 13, make_event_line("late", "2014-12-25T00:00:00Z")
    )
    write_hourly_file(tmp_path, JAN_3, 0, make_event_line("next day"))
    skipped_names = (f"{hourly_file.name}.1", f"_{hourly_file.name}.tmp")
    for file_name in skipped_names:
        write_archive(hourly_file.with_name(file_name), [make_event_line("stray")])
    events_df = scan_day(spark, str(tmp_path), JAN_2)
    assert collect_sorted(events_df, "id", "source_date", "source_hour") == [
        ("late", JAN_2, 13)
    ]
    assert all(file_name in caplog.text for file_name in skipped_names)


@pytest.mark.parametrize("name", ["2015-01-02-05.json.gz", "events [1].json.gz"])
def test_scan_fails_on_unexpected_file_unless_policy_is_set(spark, tmp_path, name):
    write_archive(
        write_hourly_file(tmp_path, JAN_2, 0, make_event_line("hourly")).with_name(
            name
        ),
        [make_event_line("other")],
    )
    with pytest.raises(UnexpectedFiles):
        scan_day(spark, str(tmp_path), JAN_2)
    for policy, expected_ids in {
        "read": ["hourly", "other"],
        "skip": ["hourly"],
    }.items():
        with session_settings(spark, {OTHER_FILES_SETTING: policy}):
            assert ids(scan_day(spark, str(tmp_path), JAN_2)) == dict.fromkeys(
                expected_ids, 1
            )


def test_scan_fails_on_duplicate_file_without_original(spark, tmp_path):
    write_archive(
        tmp_path / "data/2015-01-02/2015-01-02-5.json.gz.1",
        [make_event_line("only copy")],
    )
    with pytest.raises(UnexpectedFiles):
        scan_day(spark, str(tmp_path), JAN_2)


def test_scan_reads_explicit_paths_regardless_of_file_name(spark, tmp_path):
    other_file = write_archive(tmp_path / "events.json.gz", [make_event_line("a")])
    hourly_file = write_hourly_file(tmp_path, JAN_2, 0, make_event_line("b"))
    assert ids(scan_events(spark, [str(other_file), str(hourly_file)])) == {
        "a": 1,
        "b": 1,
    }


def test_scan_fails_on_missing_day(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_day(spark, str(tmp_path), JAN_2)
