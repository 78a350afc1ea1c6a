"""Forecast hourly event volume from history that contains outages and duplicate loads."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.calendar import hourly_counts
from forgepulse.storage import materialize

# Days whose ratio to the weekday median is outside this range count as outages or duplicate loads.
NORMAL_RATIO_RANGE = (0.7, 1.5)


def forecast_hourly_events(
    activity: DataFrame, first_day: dt.date, forecast_from: dt.date, days: int = 7
) -> DataFrame:
    """Return hourly `forecast` and `actual` event counts, fitted on days before `forecast_from`.

    The forecast is the weekday's median volume, times a linear trend, times the hour's share of
    the day. The trend and shares exclude outlier days. Shares are pooled across all weekdays,
    which is far less noisy than estimating each hour of the week separately.
    """
    hourly = materialize(
        hourly_counts(
            activity, first_day, forecast_from + dt.timedelta(days - 1)
        ).withColumns(
            {
                "weekday": F.weekday("day"),
                "days_ahead": F.datediff("day", F.lit(forecast_from)),
            }
        )
    )
    history = (
        hourly.where(F.col("days_ahead") < 0)
        .withColumn(
            "volume", F.sum("events").over(Window.partitionBy("weekday", "day"))
        )
        .withColumn("usual", F.median("volume").over(Window.partitionBy("weekday")))
        .withColumn("ratio", F.try_divide("volume", "usual"))
    )
    inliers = history.where(F.col("ratio").between(*NORMAL_RATIO_RANGE))
    intercept, slope = inliers.agg(
        F.ifnull(F.regr_intercept("ratio", "days_ahead"), F.lit(1.0)),
        F.zeroifnull(F.regr_slope("ratio", "days_ahead")),
    ).first()
    weekday_medians = history.select("weekday", "usual").distinct()
    hourly_shares = inliers.groupBy("hour").agg(
        (F.sum("events") / F.sum("volume")).alias("share")
    )

    prediction = (
        F.col("usual") * (intercept + slope * F.col("days_ahead")) * F.col("share")
    )
    return (
        hourly.where(F.col("days_ahead") >= 0)
        .join(weekday_medians, "weekday", "left")
        .join(hourly_shares, "hour", "left")
        .select(
            "hour_start",
            F.col("events").alias("actual"),
            F.greatest(prediction, F.lit(0.0)).alias("forecast"),
        )
    )
