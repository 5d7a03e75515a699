"""Tests that corpus jobs return the same rows when the worker holding their shuffle files is repeatedly lost."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from modelyard.llm import jobs
from modelyard.session import run_concurrently
from tests.support import assert_same_rows, collect_records

SHUFFLING_JOBS = [
    jobs.document_near_duplicates,
    jobs.embedding_neighbours,
    jobs.document_quality_sample,
    jobs.document_sequences,
    jobs.page_archives,
    jobs.document_manifest,
    jobs.document_exact_duplicates,
    jobs.benchmark_search,
    partial(jobs.document_shards, max_bytes=50_000),
]


@contextmanager
def losing_shuffle_files(spark):
    """Simulate losing the only worker, at most once per Spark job. Yield the set of retried stage IDs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    retried_stage_ids = set()

    def inject_worker_failures():
        disrupted_job_ids = set()
        while not stop_event.wait(0.05):
            stages = map(tracker.getStageInfo, tracker.getActiveStageIds())
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage and stage.currentAttemptId
            )
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & disrupted_job_ids:
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                disrupted_job_ids = active_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
            future.result()


def test_shuffle_file_loss_does_not_change_results(spark, tiny_dir):
    def run_jobs():
        return run_concurrently(
            spark,
            lambda job: collect_records(job(spark, tiny_dir)),
            SHUFFLING_JOBS,
            parallelism=3,
        )

    baseline_results = run_jobs()
    with losing_shuffle_files(spark) as retried_stage_ids:
        recovered_results = run_jobs()
    assert retried_stage_ids
    for actual, expected in zip(recovered_results, baseline_results, strict=True):
        assert_same_rows(actual, expected)
