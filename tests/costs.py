"""Measure shuffle volume and task counts from the session's in-memory task metrics."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class Cost(NamedTuple):
    shuffled_bytes: int
    shuffled_rows: int
    most_tasks: int


def long_id(*parts: object) -> str:
    """Return a synthetic ID with the same length and compressibility as a real one."""
    return hashlib.md5(repr(parts).encode()).hexdigest()


def measure_cost(spark: SparkSession, action: Callable[[], object]) -> Cost:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions evict skipped stages from the status store.
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return Cost(
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        max(stage.numCompleteTasks() for stage in stages),
    )
