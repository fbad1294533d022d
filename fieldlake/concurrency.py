"""Run independent writes as concurrent Spark jobs, so small jobs can use idle cluster capacity."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 8


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run the steps concurrently and return their results in input order.

    A failing step does not cancel the others; its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
