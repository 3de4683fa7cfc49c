"""Fault injection helpers that simulate cluster failures in a local Spark session."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_GROUP = "spark.jobGroup.id"


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once per job.

    On exit, assert that at least one stage was retried.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    job_group = uuid.uuid4().hex
    tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()

    def drop_shuffle_output() -> None:
        seen_job_ids = set()
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_thread = threading.Thread(target=drop_shuffle_output)
    sc.setLocalProperty(_JOB_GROUP, job_group)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
        sc.setLocalProperty(_JOB_GROUP, None)
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId > 0 for stage in stages)
