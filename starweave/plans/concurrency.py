"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently to make use of idle cores, and return their results in order.

    The steps inherit the caller's job group, tags and scratch scope.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` concurrently to a small number of items, using one thread per item."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
