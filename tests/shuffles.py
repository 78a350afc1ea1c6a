"""Helpers for collecting shuffle metrics from an executed query plan."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class ShuffleMetrics(NamedTuple):
    rows: int
    partitions: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the query and return the metrics for each shuffle in its physical plan."""
    df.collect()
    return list(
        _iter_plan_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def _iter_plan_shuffles(node) -> Iterator[ShuffleMetrics]:
    if node.nodeName().endswith("QueryStage"):
        node = node.plan()
    if node.nodeName() == "Exchange":
        yield ShuffleMetrics(
            node.metrics().apply("shuffleRecordsWritten").value(), node.numPartitions()
        )
    for index in range(node.children().size()):
        yield from _iter_plan_shuffles(node.children().apply(index))
