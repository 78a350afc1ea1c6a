"""Cumulative aggregates over each key's events, without sorting an entire key in one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import HOUR, period_number
from forgepulse.operators.skew import HotKeys


class Scan(NamedTuple):
    """An aggregate over a key's preceding or following rows, with a merge for partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool
    inclusive: bool

    def over(self, keys: Sequence[str], order_col: Column) -> Column:
        # Reverse the sort to look ahead, since only an expanding window frame runs in linear time.
        window = Window.partitionBy(*keys).orderBy(
            order_col.desc() if self.ahead else order_col
        )
        frame = window.rangeBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)


def greatest_before(value: Column | str, inclusive: bool = False) -> Scan:
    return Scan(value, F.max, F.greatest, ahead=False, inclusive=inclusive)


def min_following(value: Column | str, inclusive: bool = False) -> Scan:
    return Scan(value, F.min, F.least, ahead=True, inclusive=inclusive)


def running_total(value: Column | str) -> Scan:
    def null_safe_add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return Scan(value, F.sum, null_safe_add, ahead=False, inclusive=True)


def scan_timeline(
    rows: DataFrame, keys: Sequence[str], timestamp_col: str, **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by `keys` and ordered by the non-null `timestamp_col`.

    Rows are only sorted within each hour. The key's other hours are merged in from one
    pre-aggregated row per hour, so the window across hours is bounded by the time range
    rather than by the key's event volume.
    """
    bucket_keys = [*keys, "_hour"]
    bucketed_df = rows.withColumn("_hour", period_number(timestamp_col, HOUR))
    hourly_df = bucketed_df.groupBy(*bucket_keys).agg(
        *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
    )
    cross_hour_cols = {
        name: scan._replace(value=name, inclusive=False).over(keys, F.col("_hour"))
        for name, scan in scans.items()
    }
    merged_cols = {
        name: scan.merge(
            F.col(name), scan.over(bucket_keys, F.unix_micros(timestamp_col))
        )
        for name, scan in scans.items()
    }
    joined_df = bucketed_df.join(hourly_df.withColumns(cross_hour_cols), bucket_keys)
    return joined_df.withColumns(merged_cols).drop("_hour")


def add_first_follow_up(
    anchors_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add to each anchor row the earliest `created_at` among its key's events matching `condition`.

    `anchors_df` must have one row per key, and `condition` may reference columns from both sides.
    Anchors with no matching event get null.
    """
    hot_keys = HotKeys(events_df, keys)
    return (
        hot_keys.replicate(anchors_df)
        .join(hot_keys.scatter(events_df), hot_keys.salted_keys, "left")
        .groupBy(*anchors_df.columns)
        .agg(F.min(F.when(condition, F.col("created_at"))).alias(output_col))
    )
