"""Fault injection that simulates executor loss by dropping a local session's shuffle output while jobs run."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_shuffle_output(spark, every=3):
    """Drop all shuffle output once per `every` jobs. Yields a list that is filled with retried stage IDs on exit."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids, retried_stage_ids = set(), []

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            if (
                target_job_ids := {
                    job_id
                    for job_id in status_tracker.getActiveJobsIds()
                    if job_id % every == 0
                }
                - affected_job_ids
            ):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.update(target_job_ids)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield retried_stage_ids
    finally:
        stop_event.set()
        thread.join()
    jobs = filter(None, map(status_tracker.getJobInfo, affected_job_ids))
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    )
    retried_stage_ids.extend(
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    )
