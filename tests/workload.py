"""Collect Spark task metrics for the jobs triggered by an action."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tests.support import rows


@dataclass(frozen=True)
class WorkloadMetrics:
    """A query's result and its input and shuffle metrics.

    Attributes:
        result: Collected result rows.
        shuffled: Total shuffle records written.
        read: Total input records read.
        per_task: Highest mean number of shuffle records read per task in any stage.
    """

    result: list[tuple] = field(repr=False)
    shuffled: int
    read: int
    per_task: float


def measure_workload(
    spark: SparkSession, build_query: Callable[[], DataFrame]
) -> WorkloadMetrics:
    """Build and collect a query in a dedicated job group, and return its rows and metrics."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = rows(build_query())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return WorkloadMetrics(
        result,
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.inputRecords() for stage in stages),
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages),
    )
