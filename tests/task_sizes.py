"""Capture shuffle and output metrics for Spark tasks."""

from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4


class TaskMetrics(NamedTuple):
    rows_from_shuffle: int
    rows_to_shuffle: int
    bytes_to_shuffle: int
    rows_written: int
    bytes_written: int


@contextmanager
def finished_tasks(spark):
    """Yield a list, populated on exit with the metrics of every task run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    tasks = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield tasks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_tasks = status_store.taskList(stage_id, 0, 100_000)
        for i in range(stage_tasks.size()):
            if (metrics_option := stage_tasks.apply(i).taskMetrics()).isDefined():
                metrics = metrics_option.get()
                tasks.append(
                    TaskMetrics(
                        metrics.shuffleReadMetrics().recordsRead(),
                        metrics.shuffleWriteMetrics().recordsWritten(),
                        metrics.shuffleWriteMetrics().bytesWritten(),
                        metrics.outputMetrics().recordsWritten(),
                        metrics.outputMetrics().bytesWritten(),
                    )
                )
