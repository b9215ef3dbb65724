"""Simulate shuffle output loss in a running local session, as happens when a cluster loses a worker."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, pause_seconds: float = 0.5
) -> Iterator[set[int]]:
    """Repeatedly report the only host as lost to the scheduler, and yield the set of affected job IDs.

    A failure is injected at most once per job, and only while no other job is active, so no stage exhausts its retries.
    """
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if len(active_job_ids) == 1 and not active_job_ids & affected_job_ids:
                scheduler.workerRemoved("worker", host, "lost for the test")
                affected_job_ids.update(active_job_ids)
                stop_event.wait(pause_seconds)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()
