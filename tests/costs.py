"""Spark job and shuffle metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics populated on exit: ``n_jobs``, ``shuffled_rows`` and ``shuffled_bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    metrics.n_jobs = len(job_ids)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
