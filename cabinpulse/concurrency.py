"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], n_threads: int = 8
) -> list[Result]:
    """Run ``steps`` on a pool of ``n_threads`` threads and return their results in submission order.

    The threads only submit Spark jobs. They inherit the caller's job group, so cancelling it cancels their jobs.
    """
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
