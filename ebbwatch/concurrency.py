"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ebbwatch.session import lean_driver

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in threads that inherit the caller's job group. Return results in input order.

    Fitting a boosted model runs many short jobs sequentially, so a single fit leaves most of a cluster idle.
    """
    with lean_driver(spark), ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item so that each thread gets its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
