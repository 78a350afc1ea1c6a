"""End-to-end CLI tests that run operator workflows on a few days of synthetic data."""

import shlex
import shutil

import pytest

from forgepulse import cli
from forgepulse.schemas import ACTIVITY_COLUMNS
from forgepulse.warehouse.table import Table
from tests.builders import (
    JAN_2,
    JAN_3,
    SimulatedCrash,
    truncate_file,
    get_table_path,
    stop,
    collect_sorted,
    write_source_day,
)

DATE_RANGE_ARGS = "--first-day 2015-01-02 --last-day 2015-01-03"


@pytest.fixture
def run(spark, database, tmp_path):
    """Return a CLI runner that adds the path and database options each command accepts."""
    for day in (JAN_2, JAN_3):
        write_source_day(tmp_path / "source", day)
    option_values = {
        f"--{name}": tmp_path / name for name in ("source", "lake", "checkpoint")
    }
    option_values["--database"] = database

    def run_command(command_line: str) -> int:
        argv = shlex.split(command_line)
        options = cli.COMMANDS[getattr(cli, argv[0].replace("-", "_"))]
        argv += [
            f"{option}={option_values[option]}"
            for option in options
            if option in option_values
        ]
        return cli.main(argv, spark)

    return run_command


def test_daily_pipeline_and_downstream_commands(spark, database, run):
    assert run("daily --date 2015-01-02") == 0
    assert run("daily --date 2015-01-04") == cli.BAD_DATA
    assert run("check-table") == 0
    assert run("freshness --as-of 2015-01-03T00:00") == 0
    assert run("freshness --as-of 2015-02-01T00:00") == cli.BAD_DATA
    assert run("refresh --date 2015-01-02") == 0
    assert run("build-models") == 0
    assert run("report user_sessions --set gap_seconds=3600 --save-as sessions") == 0
    for name in (
        "lake_day_summary",
        "daily_summary",
        "monthly_repo_report",
        "sessions",
    ):
        assert collect_sorted(spark.table(f"{database}.{name}"), "events") == [(24,)]


def test_detects_and_repairs_duplicate_load(spark, database, run):
    assert run(f"land {DATE_RANGE_ARGS}") == 0
    assert run(f"backfill {DATE_RANGE_ARGS}") == 0
    assert run("load-day --year 2015 --month 01 --day 02") == 0
    assert run("load-valid-lines --date 2015-01-03") == 0
    assert run("check-table") == run(f"reconcile {DATE_RANGE_ARGS}") == cli.BAD_DATA
    assert run("compact") == run("deduplicate --save-as repaired") == 0
    assert spark.table(f"{database}.repaired").count() == 48
    assert run("reload-day --date 2015-01-02") == run(f"merge {DATE_RANGE_ARGS}") == 0
    assert run("check-table") == run(f"reconcile {DATE_RANGE_ARGS}") == 0


def test_lake_commands_run_without_prior_warehouse_load(
    spark, database, run, tmp_path, capsys
):
    assert (
        run(f"land {DATE_RANGE_ARGS}")
        == run(f"check-lake {DATE_RANGE_ARGS}")
        == run(f"field-drift {DATE_RANGE_ARGS}")
        == 0
    )
    assert run(f"lake-report payload_key_profile {DATE_RANGE_ARGS} --save-as keys") == 0
    assert collect_sorted(spark.table(f"{database}.keys"), "payload_key", "events") == [
        ("size", 48)
    ]
    assert run("load-new-files") == 0
    assert spark.table(f"{database}.activity").count() == 48

    truncate_file(tmp_path / "lake/data/2015-01-03/2015-01-03-5.json.gz")
    assert run(f"check-lake {DATE_RANGE_ARGS}") == cli.BAD_DATA
    assert "2015-01-03-5.json.gz" in capsys.readouterr().out


def test_findings_are_saved_without_truncation(spark, run, tmp_path):
    assert run("land --first-day 2015-01-01 --last-day 2015-01-12") == cli.BAD_DATA
    (findings_path,) = (tmp_path / "lake/_findings").iterdir()
    assert (
        spark.read.json(str(findings_path)).where("status = 'missing'").count() == 240
    )


@pytest.mark.parametrize(
    "command_line, result",
    [
        ("report activity_summary --save-as summary", "summary"),
        (
            "report activity_summary --save-as summary --created-between 2015-01-02 2015-01-02",
            "summary",
        ),
        ("build-models", "monthly_repo_report"),
    ],
)
def test_commands_recover_interrupted_partition_swap_before_reading(
    spark, database, table, run, monkeypatch, command_line, result
):
    assert (
        run(f"land {DATE_RANGE_ARGS}")
        == run("load-day --year 2015 --month 1 --day 2")
        == 0
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_insert", stop)
        run("reload-day --date 2015-01-02")
    shutil.rmtree(get_table_path(table) / "source_date=2015-01-02")
    assert run(command_line) == 0
    assert collect_sorted(spark.table(f"{database}.{result}"), "events") == [(24,)]


def test_source_refetch_and_table_maintenance_commands(spark, database, run):
    assert (
        run(f"backfill-from-source {DATE_RANGE_ARGS}")
        == run("refetch-day --date 2015-01-02")
        == 0
    )
    assert run("refetch-day --date 2015-01-04") == cli.BAD_DATA
    assert run("purge-private") == run(f"widen {DATE_RANGE_ARGS}") == 0
    assert (
        collect_sorted(spark.table(f"{database}.activity"), "repo_owner")
        == [("acme",)] * 48
    )


def test_export_day_appends_through_connector(spark, run, tmp_path):
    export_command = (
        f"export-day --date 2015-01-02 --connector orc --option path {tmp_path}/outside"
    )
    assert (
        run(f"land {DATE_RANGE_ARGS}")
        == run(export_command)
        == run(export_command)
        == 0
    )
    exported_df = spark.read.orc(f"{tmp_path}/outside")
    assert (tuple(exported_df.columns), exported_df.count()) == (ACTIVITY_COLUMNS, 48)


def test_streams_new_contributors_from_lake(spark, database, run):
    assert (
        run(f"land {DATE_RANGE_ARGS}")
        == run("stream new_contributors --save-as newcomers")
        == 0
    )
    contributors_df = spark.table(f"{database}.newcomers")
    assert collect_sorted(contributors_df, "user_name", "contributions") == [
        ("ann", 48)
    ]


def test_relative_source_path_resolves_to_absolute_uri(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    args = cli.build_parser().parse_args(
        shlex.split(f"land {DATE_RANGE_ARGS} --source files --lake lake")
    )
    assert args.source == (tmp_path / "files").as_uri()


@pytest.mark.parametrize(
    "command_line",
    [
        "backfill --first-day 2015-01-03 --last-day 2015-01-02",
        "report predict_user_churn --save-as no_cutoff",
        "report activity_summary --save-as activity",
    ],
)
def test_invalid_arguments_return_bad_request(run, command_line):
    assert run(command_line) == cli.BAD_REQUEST


def test_load_day_requires_year_month_and_day(run):
    with pytest.raises(SystemExit):
        run("load-day --year 2015 --month 1")
