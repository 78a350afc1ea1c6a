"""Queries that build the SQL models in a scratch database from a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forgepulse.plans import models
from forgepulse.sources.extracts import extract_path
from forgepulse.warehouse.catalog import create_scratch_database


def materialize_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the totals per source date as a table and return it."""
    database = create_scratch_database(spark)
    (summary_model,) = models.load_bundled_models("lake_day_summary")
    source_view = _create_history_view(spark, data_dir, database)
    return models.materialize_sql(
        spark,
        f"{database}.{summary_model.name}",
        summary_model.sql,
        activity=source_view,
    )


def build_models(
    spark: SparkSession, data_dir: str, cutoff_date: dt.date = dt.date(2015, 3, 1)
) -> DataFrame:
    """Build the monthly report from source dates before `cutoff_date`, then from all dates."""
    database = create_scratch_database(spark)
    report_models = models.load_bundled_models("monthly_report")
    for predicate in (f"source_date < DATE '{cutoff_date}'", "true"):
        source_view = _create_history_view(spark, data_dir, database, predicate)
        model_dfs = models.build_models(
            spark, report_models, database, activity=source_view
        )
    return model_dfs["monthly_repo_report"]


def _create_history_view(
    spark: SparkSession, data_dir: str, database: str, predicate: str = "true"
) -> str:
    view_name = f"{database}.activity"
    sql = f"SELECT * FROM parquet.`{extract_path(data_dir, 'activity_history')}` WHERE {predicate}"
    models.materialize_sql(spark, view_name, sql, "view")
    return view_name
