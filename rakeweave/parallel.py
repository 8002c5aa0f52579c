"""Small Spark jobs that run side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def together(spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """``job`` of every item, in the order of the items, with all jobs running at once.

    For steps that are independent and small: one after the other, each would leave most of a cluster idle.
    The first failure is raised when all have ended.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # each job gets its own copy of the caller's job group, tags and other local properties
        running = [pool.submit(inheritable_thread_target(spark)(partial(job, item))) for item in items]
    return [found.result() for found in running]
