"""Tests for SQL model materialization and data quality checks."""

import pytest

from forgepulse.plans.models import Model, ModelTestError, build_models, materialize_sql
from forgepulse.quality.checks import check_table, source_freshness
from forgepulse.warehouse.activity import append_activity, replace_days
from tests.builders import (
    JAN_1,
    JAN_2,
    JAN_3,
    make_activity,
    utc_timestamp,
    collect_sorted,
)

DAYS = (JAN_1, JAN_2, JAN_3)


def test_model_replaces_previous_table_or_view(spark, database):
    name = f"{database}.model"
    for version, kind in enumerate(["table", "table", "view", "view", "table"]):
        model_df = materialize_sql(
            spark, name, f"SELECT {version} AS column_{version}", kind
        )
        assert (model_df.columns, collect_sorted(model_df)) == (
            [f"column_{version}"],
            [(version,)],
        )
        assert (spark.catalog.getTable(name).tableType == "VIEW") == (kind == "view")


@pytest.mark.parametrize("kind", ["table", "view"])
def test_model_cannot_overwrite_loaded_table(spark, table, kind):
    append_activity(make_activity(spark, {}), table.name)
    with pytest.raises(FileExistsError):
        materialize_sql(spark, table.name, "SELECT 1", kind)
    assert table.read().count() == 1


def test_daily_model_tracks_changes_and_recomputes_only_affected_days(
    spark, database, table
):
    def build(measure="count(*) AS events", kind="daily"):
        sql = f"SELECT source_date, {measure} FROM {{activity}} GROUP BY source_date"
        return materialize_sql(
            spark, f"{database}.model", sql, kind, activity=table.name
        )

    assert collect_sorted(build()) == []
    append_activity(
        make_activity(spark, *({"source_date": day} for day in DAYS)), table.name
    )
    assert (
        collect_sorted(build(kind="table"))
        == collect_sorted(build())
        == [(day, 1) for day in DAYS]
    )
    initial_files = set(build().inputFiles())

    append_activity(make_activity(spark, {"source_date": JAN_2}), table.name)
    replace_days(table, make_activity(spark), [JAN_3])
    assert collect_sorted(build()) == [(JAN_1, 1), (JAN_2, 2)]
    (reused_file,) = initial_files & set(build().inputFiles())
    assert "source_date=2015-01-01" in reused_file

    spark.sql(f"DROP TABLE {database}.model")
    assert reused_file in build().inputFiles()
    assert collect_sorted(build("'{x}' AS other")) == [(JAN_1, "{x}"), (JAN_2, "{x}")]


@pytest.mark.parametrize("kind", ["table", "daily", "view"])
def test_failed_rebuild_preserves_last_good_version(spark, database, table, kind):
    def build(expression):
        model = Model(
            "model",
            f"SELECT source_date, {expression} AS n FROM {{activity}}",
            kind,
            ["n"],
        )
        build_models(spark, [model], database, activity=table.name)

    append_activity(make_activity(spark, {"repo_id": 1}), table.name)
    build("repo_id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        build("repo_id div count_commits")
    with pytest.raises(ModelTestError):
        build("nullif(repo_id, 1)")
    assert collect_sorted(spark.table(f"{database}.model"), "n") == [(1,)]


def test_daily_model_rejects_new_partition_that_fails_data_test(spark, database, table):
    models = [
        Model("model", "SELECT source_date, id FROM {activity}", "daily", unique=["id"])
    ]
    append_activity(make_activity(spark, {"id": "1", "source_date": JAN_1}), table.name)
    build_models(spark, models, database, activity=table.name)
    append_activity(make_activity(spark, {"id": "1"}), table.name)
    with pytest.raises(ModelTestError):
        build_models(spark, models, database, activity=table.name)
    assert collect_sorted(spark.table(f"{database}.model"), "source_date") == [(JAN_1,)]


def test_non_placeholder_braces_are_preserved(spark, database):
    model_df = materialize_sql(spark, f"{database}.model", "SELECT 'a{2}' AS text")
    assert collect_sorted(model_df) == [("a{2}",)]


def test_unknown_materialization_is_rejected(spark, database):
    with pytest.raises(ValueError):
        materialize_sql(spark, f"{database}.model", "SELECT 1", "index")


def test_failed_data_test_blocks_downstream_models(spark, database):
    models = [
        Model("numbers", "SELECT explode(array(1, 1, NULL)) AS n", "view"),
        Model("facts", "SELECT * FROM {numbers}", not_null=["n"], unique=["n"]),
        Model("report", "SELECT count(*) AS facts FROM {facts}"),
    ]
    with pytest.raises(
        ModelTestError, match=r"facts failed not_null\(n\) x1, unique\(n\) x1"
    ):
        build_models(spark, models, database)
    assert not spark.catalog.tableExists(f"{database}.report")


def test_uniqueness_check_supports_composite_keys(spark):
    activity_df = make_activity(
        spark, *[{"id": "1", "repo_id": repo} for repo in (1, 1, 1, 2, None, None)]
    )
    assert collect_sorted(check_table(activity_df, unique=[["id", "repo_id"]])) == [
        ("unique", "id, repo_id", 2)
    ]


@pytest.mark.parametrize(
    "as_of, age, status",
    [
        ("01-01 23:59:59", None, "error"),
        ("01-03 00:00:00", 86_400, "pass"),
        ("01-03 00:00:01", 86_401, "warn"),
        ("01-04 00:00:01", 172_801, "error"),
    ],
)
def test_freshness_ignores_future_timestamps(spark, as_of, age, status):
    activity_df = make_activity(
        spark,
        {"created_at": utc_timestamp("01-02")},
        {"created_at": utc_timestamp("12-31")},
    )
    report_df = source_freshness(activity_df, "created_at", utc_timestamp(as_of))
    assert collect_sorted(report_df, "age_seconds", "status") == [(age, status)]
