"""Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def once(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe memoized wrapper for `func`. The first caller computes the result while the others block."""
    cached_func, lock = cache(func), Lock()

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run `funcs` concurrently and return their results in order. The first failure is raised after all finish."""
    with ThreadPoolExecutor(max_workers=max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]
