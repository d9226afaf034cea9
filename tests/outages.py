"""Fault injection helpers that simulate executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_sorted_rows

# Back off exponentially between injected failures so that jobs finish even on a slow machine.
_INITIAL_DELAY_SECONDS = 0.2
_BACKOFF_FACTOR = 1.03


def _inject_failures(spark: SparkSession) -> int:
    """Kill the latest tasks, drop all shuffle output and cached blocks, and return the kill count."""
    sc = spark.sparkContext._jsc.sc()
    n_tasks = sc.taskScheduler().nextTaskId()
    latest_task_ids = range(n_tasks - sc.defaultParallelism(), n_tasks)
    n_killed = sum(
        sc.killTaskAttempt(task_id, False, "outage") for task_id in latest_task_ids
    )
    sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        sc.env().blockManager().master().removeRdd(rdd_id, False)
    return n_killed


def _rounded_rows(job: Callable[[], DataFrame]) -> list[list]:
    return [
        [round(value, 5) if isinstance(value, float) else value for value in row]
        for row in collect_sorted_rows(job())
    ]


def assert_fault_tolerant(spark: SparkSession, jobs: Mapping[str, Callable]) -> None:
    """Run the jobs concurrently, without and then with injected failures, and assert equal rows."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        expected = dict(zip(jobs, pool.map(_rounded_rows, jobs.values())))
        futures = {name: pool.submit(_rounded_rows, job) for name, job in jobs.items()}
        n_killed, delay = 0, _INITIAL_DELAY_SECONDS
        while wait(futures.values(), delay).not_done:
            n_killed += _inject_failures(spark)
            delay *= _BACKOFF_FACTOR
    assert n_killed and all(expected.values())
    assert [name for name in jobs if futures[name].result() != expected[name]] == []
