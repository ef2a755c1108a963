"""Capture Spark stage metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stage_metrics = []
    sc.addJobTag(tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_infos = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    # Long-running sessions quickly evict skipped stages, so their info may be None.
    executed_stage_ids = [
        stage.stageId for stage in stage_infos if stage and stage.numCompletedTasks
    ]
    stage_metrics += map(jvm_sc.statusStore().lastStageAttempt, executed_stage_ids)
