"""Entry points that run the models on a data directory. Default dates leave a holdout period."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forgepulse.learning import bots, churn, forecast, recommendations, segments
from forgepulse.sources.extracts import activity_history


def predict_user_churn(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2015, 3, 23)
) -> DataFrame:
    """Predict each recently active user's probability of two weeks of inactivity from `cutoff`."""
    return churn.predict_user_churn(activity_history(spark, data_dir), cutoff)


def detect_bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active user by behavioural similarity to declared bots."""
    return bots.detect_bot_accounts(activity_history(spark, data_dir))


def recommend_repos(
    spark: SparkSession, data_dir: str, before: dt.date = dt.date(2015, 3, 16)
) -> DataFrame:
    """Recommend ten repositories to each user who starred at least one before the given date."""
    return recommendations.recommend_repos(activity_history(spark, data_dir), before)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their mix of event types."""
    return segments.segment_users(activity_history(spark, data_dir))


def forecast_hourly_events(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2015, 1, 5),
    forecast_from: dt.date = dt.date(2015, 3, 30),
) -> DataFrame:
    """Forecast one week of hourly event volume from the preceding weeks."""
    history = activity_history(spark, data_dir)
    return forecast.forecast_hourly_events(history, first_day, forecast_from)
