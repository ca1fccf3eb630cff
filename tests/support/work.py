"""Spark read, shuffle and write metrics for a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def measured_work(spark):
    """Yield a Counter of the block's `read_rows`, `shuffled_rows`, `written_rows` and `moved_bytes`, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["read_rows"] += stage.inputRecords()
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["written_rows"] += stage.outputRecords()
            metrics["moved_bytes"] += (
                stage.shuffleWriteBytes()
                + stage.diskBytesSpilled()
                + stage.outputBytes()
            )
