"""Helpers for collecting per-stage input, output and shuffle metrics from Spark jobs."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_fetched: int
    rows_shuffled: int
    rows_written: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run `action` and return the metrics for each stage it executed."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        store.lastStageAttempt,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.inputRecords(),
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
        )
        for stage in stages
        if stage.numCompleteTasks()
    ]
