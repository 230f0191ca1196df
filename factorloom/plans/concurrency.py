"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    fn: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Apply ``fn`` to each item, in threads that inherit the job group and scratch scope."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item so each thread gets its own copy of the context and local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(fn), item)
            for item in items
        ]
        return [future.result() for future in futures]
