"""Churn prediction for recently active users."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import utc_date
from forgepulse.learning.classifier import fit_logistic_regression
from forgepulse.operators import measures
from forgepulse.operators.calendar import created_between
from forgepulse.operators.rows import filter_not_null
from forgepulse.storage import materialize


def predict_user_churn(
    activity: DataFrame,
    cutoff: dt.date,
    active_days: int = 28,
    horizon_days: int = 14,
    training_cutoffs: int = 2,
) -> DataFrame:
    """Predict each recently active user's probability of no activity in the horizon from `cutoff`.

    The model is trained on all users at `training_cutoffs` earlier cutoffs, one horizon apart, so
    no event on or after the cutoff leaks into `churn_probability`. `churned` is the observed
    outcome, limited to the available data, and is included for evaluation.
    """
    horizon = dt.timedelta(horizon_days)
    lookback_days = 2 * active_days
    cutoffs = [cutoff - offset * horizon for offset in range(training_cutoffs + 1)]
    events_in_range = created_between(
        activity,
        min(cutoffs) - dt.timedelta(lookback_days),
        cutoff + horizon - dt.timedelta(1),
    )
    days_ago = F.datediff("cutoff", "day")

    def within_last(days: int) -> Column:
        return days_ago.between(1, days)

    feature_exprs = {
        "silent_days": F.min(F.when(within_last(active_days), days_ago)),
        "recent_events": F.sum(F.when(within_last(active_days), F.col("events"))),
        "days_in_last_week": F.count_if(within_last(7)),
        "recent_days": F.count_if(within_last(active_days)),
        "remembered_days": F.count_if(within_last(lookback_days)),
    }
    examples = materialize(
        filter_not_null(events_in_range, "user_name")
        .groupBy("user_name", utc_date("created_at").alias("day"))
        .agg(measures.events())
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("user_name", "cutoff")
        .agg(
            (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .where(F.col("recent_days") > 0)
    )
    features = [F.log1p(name) for name in feature_exprs]
    probability = fit_logistic_regression(
        examples.where(F.col("cutoff") < cutoff), features, "churned"
    )
    return examples.where(F.col("cutoff") == cutoff).select(
        "user_name", "churned", probability.alias("churn_probability")
    )
