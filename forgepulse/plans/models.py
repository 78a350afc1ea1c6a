"""SQL models: named warehouse queries that are materialized and tested after each load."""

import logging
import re
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.plans.incremental import rebuild_by_lake_day
from forgepulse.quality.checks import check_table
from forgepulse.warehouse.activity import get_or_create_activity_table
from forgepulse.warehouse.catalog import (
    claim_as_derived,
    unregister_derived,
    save_table,
)
from forgepulse.warehouse.table import Table

log = logging.getLogger(__name__)

MODEL_KINDS = ("view", "table", "daily")


@dataclass(frozen=True)
class Model:
    """A named SQL query and the data tests its output must pass.

    `kind` is `view`, `table` or `daily`. A daily model is an incremental table: its SQL must keep
    `source_date` and process each source date of `{activity}` independently, so that rebuilds can
    reuse unchanged days. In `sql`, `{name}` references a source or an upstream model. Each entry
    in `unique` is a column or a list of columns.
    """

    name: str
    sql: str
    kind: str = "table"
    not_null: Sequence[str] = ()
    unique: Sequence[str | Sequence[str]] = ()


class ModelTestError(Exception):
    """Raised when a model's new output fails a data test. The previous version is kept."""


def models_from_toml(text: str) -> list[Model]:
    """Parse the `[[model]]` entries of a TOML document, preserving their order."""
    return [Model(**entry) for entry in tomllib.loads(text)["model"]]


def load_bundled_models(name: str) -> list[Model]:
    """Load a model set from the library's `model_sets` folder."""
    return models_from_toml(
        (files(__package__) / "model_sets" / f"{name}.toml").read_text("utf-8")
    )


def materialize_sql(
    spark: SparkSession, name: str, sql: str, kind: str = "table", /, **inputs: str
) -> DataFrame:
    """Materialize a query as the given `kind`, replacing any previous version, and return it.

    `inputs` maps each `{placeholder}` in the SQL to a table name.
    """
    return _build_model(
        spark, name, Model(name, sql, kind), inputs, trust_journal=False
    )


def build_models(
    spark: SparkSession,
    models: Sequence[Model],
    database: str,
    /,
    trust_journal: bool = False,
    **sources: str,
) -> dict[str, DataFrame]:
    """Build and test `models` in order in `database`, and return their DataFrames by name.

    A model that errors or fails a test keeps its previous version. The first test failure raises
    ModelTestError, so no downstream model is built on invalid data. `trust_journal` lets daily
    models detect changed days from the load journal instead of listing all of the table's files.
    """
    inputs, model_dfs = dict(sources), {}
    for model in models:
        name = f"{database}.{model.name}"
        model_dfs[model.name] = _build_model(spark, name, model, inputs, trust_journal)
        inputs[model.name] = name
        log.info("built and tested %s %s", model.kind, name)
    return model_dfs


def _build_model(
    spark: SparkSession,
    name: str,
    model: Model,
    inputs: dict[str, str],
    trust_journal: bool,
) -> DataFrame:
    if model.kind not in MODEL_KINDS:
        raise ValueError(
            f"the kind of {name} must be one of {MODEL_KINDS}, not {model.kind!r}"
        )
    for placeholder, source in inputs.items():
        if f"{{{placeholder}}}" in model.sql:
            Table.existing(spark, source).finish_pending()
    sql = _render_sql(model.sql, inputs)
    run_tests = partial(_run_model_tests, model)
    model_df = spark.sql(sql)
    claim_as_derived(spark, name)
    if model.kind == "table":
        return save_table(model_df, name, check=run_tests)
    if model.kind == "daily":
        source = get_or_create_activity_table(spark, inputs["activity"])
        transform = partial(_run_sql_on_activity, model.sql)
        return rebuild_by_lake_day(
            source, name, transform, model.sql, run_tests, trust_journal
        )
    run_tests(model_df)
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "VIEW"
    ):
        unregister_derived(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def _render_sql(sql: str, inputs: dict[str, str]) -> str:
    return re.sub(r"\{(\w+)\}", lambda match: inputs.get(match[1], match[0]), sql)


def _run_sql_on_activity(sql: str, activity: DataFrame) -> DataFrame:
    """Run the SQL with `{activity}` bound to the given subset of the activity table."""
    template = (
        sql.replace("{", "{{").replace("}", "}}").replace("{{activity}}", "{activity}")
    )
    return activity.sparkSession.sql(template, activity=activity)


def _run_model_tests(model: Model, rows: DataFrame) -> None:
    failed_checks = (
        check_table(rows, model.not_null, model.unique)
        .where(F.col("failures") > 0)
        .collect()
    )
    if failed_checks:
        details = ", ".join(
            f"{check}({column}) x{failures}"
            for check, column, failures in failed_checks
        )
        raise ModelTestError(f"model {model.name} failed {details}")
