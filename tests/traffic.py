"""Collect shuffle write metrics for Spark jobs."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def track_shuffle_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of ``shuffled_bytes`` and ``shuffled_rows`` for jobs started in the block, populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                shuffled_bytes=stage.shuffleWriteBytes(),
                shuffled_rows=stage.shuffleWriteRecords(),
            )
