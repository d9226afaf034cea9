"""Run independent model fits, or other sequences of Spark jobs, concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Each running fit caches its own binned copy of the samples, so lower this if memory is limited.
CONCURRENT_FITS_SETTING = "spark.ebbcast.concurrentFits"
DEFAULT_CONCURRENT_FITS = 8


def run_concurrently(
    spark: SparkSession, fit_fns: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the fit functions in a thread pool and return their results in input order.

    Fitting a boosted model runs many short sequential jobs, between which the cluster would
    otherwise be idle. The threads inherit the caller's job group. If one fit fails or is cancelled,
    the others are cancelled.
    """
    sc = spark.sparkContext
    tag = f"fits-{uuid.uuid4().hex}"

    def run_with_tag(fit_fn: Callable[[], Result]) -> Result:
        sc.addJobTag(tag)
        return fit_fn()

    n_threads = int(
        spark.conf.get(CONCURRENT_FITS_SETTING, str(DEFAULT_CONCURRENT_FITS))
    )
    pool = ThreadPoolExecutor(n_threads)
    futures = [
        pool.submit(inheritable_thread_target(spark)(run_with_tag), fn)
        for fn in fit_fns
    ]
    try:
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
        # Cancel repeatedly, since a single cancellation misses any fit that is between jobs.
        while pending := [future for future in futures if not future.done()]:
            sc.cancelJobsWithTag(tag)
            wait(pending, timeout=0.1)
