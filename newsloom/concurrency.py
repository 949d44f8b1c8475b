"""Run independent Spark actions concurrently so one job's stragglers overlap with other jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently, wait for all, then return results or raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, values: Iterable[T], action: Callable[[T], Any]
) -> list[Any]:
    """Apply ``action`` concurrently to a small number of values, such as the three feeds."""
    return together(spark, *(partial(action, value) for value in values))
