"""Helpers for simulating executor loss during a query in a local Spark session."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, collect_sorted_rows

POLL_SECONDS = 0.002


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once during each Spark job to force recomputation.

    Yields the IDs of the affected jobs.
    """
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(POLL_SECONDS):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


def assert_survives_outages(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that shuffle loss triggers a stage retry and the job still returns the same rows as a normal run."""
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = collect_sorted_rows(job(spark, data_dir))
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in affected_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage was repeated"
    assert_same_rows(actual, collect_sorted_rows(job(spark, data_dir)))
