"""Test that corpus jobs return the same rows after repeated loss of shuffle output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from hireloom.llm import queries
from tests.helpers import assert_same_rows

JOBS = (
    "near_dedup",
    "line_dedup",
    "substring_dedup",
    "quality_scores",
    "source_mix",
    "nearest_neighbours",
    "exact_dedup",
)


@contextmanager
def losing_the_worker(spark):
    """Repeatedly report the only worker as lost, discarding all existing shuffle output.

    Spark aborts a stage after four failures, so each simulated loss waits for the jobs affected by
    the previous one to finish. Yields the ids of the stages that were observed being retried.
    """
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    retried_stages = set()

    def inject_worker_failures():
        recovering_jobs = set()
        while not stop_event.wait(0.02):
            stages = filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            active_jobs = set(tracker.getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(recovering_jobs):
                scheduler.workerRemoved("worker", host, "lost for a test")
                recovering_jobs = active_jobs | set(tracker.getActiveJobsIds())

    with ThreadPoolExecutor(1) as pool:
        injector_future = pool.submit(inject_worker_failures)
        try:
            yield retried_stages
        finally:
            stop_event.set()
            injector_future.result()


def run_all_jobs(spark, data_dir):
    def run_job(name):
        return getattr(queries, name)(spark, data_dir).toArrow()

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.fixture(scope="module")
def runs(spark, small_dir):
    baseline_run = run_all_jobs(spark, small_dir)
    with losing_the_worker(spark) as retried_stages:
        run_with_failures = run_all_jobs(spark, small_dir)
    assert retried_stages
    return run_with_failures, baseline_run


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(runs, name):
    assert_same_rows(*(run[name].result() for run in runs))
