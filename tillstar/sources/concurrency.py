"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def concurrent_map(
    spark: SparkSession, func: Callable[..., Result], *iterables: Iterable
) -> list[Result]:
    """Like ``map``, but run in threads that inherit the caller's job group and scheduler pool.

    Opening or writing a small table mostly waits on file listings, tasks or commits.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in zip(*iterables, strict=True)
        ]
    return [future.result() for future in futures]
