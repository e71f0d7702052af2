"""Fault injection helpers that simulate commit failures and shuffle file loss."""

import threading
from contextlib import contextmanager
from unittest import mock

from geoloom.runtime import storage


def failing_commit(version, root_suffix=""):
    """Patch storage to fail after `version` is fully written but before commit, for roots ending in `root_suffix`."""
    original_write_bytes = storage.write_bytes

    def write_or_fail(spark, path, content):
        if f"{root_suffix}/_commits/v{version:010d}" in path:
            raise InterruptedError("stopped by the test")
        original_write_bytes(spark, path, content)

    return mock.patch.object(storage, "write_bytes", write_or_fail)


@contextmanager
def losing_workers(spark, every=3):
    """Repeatedly simulate losing the host with all shuffle files, and yield a list with one job ID per loss.

    Losses occur at most once per `every` jobs and never twice in one job, as Spark aborts a stage that keeps failing.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = []
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_losses():
        while not stop_event.wait(0.002):
            active_job_ids = list(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) >= affected_job_ids[-1] + every
            ):
                scheduler.workerRemoved("worker", host, "lost by the test")
                affected_job_ids.append(max(active_job_ids))

    thread = threading.Thread(target=inject_worker_losses)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()
