"""Helpers for overriding Spark session settings and running checks concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shoptrail.operators.skew import MIN_HOT_ROWS_SETTING
from shoptrail.sizing import ROWS_PER_TASK_SETTING

STRESS_CONF = {
    MIN_HOT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}
"""Settings that force large-data code paths on small inputs, reject implicit cross joins and use a DST time zone."""

SMALL_TASKS_CONF = {
    ROWS_PER_TASK_SETTING: "200",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}
"""Settings that make a few thousand rows require more shuffle partitions than the session default."""


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check` concurrently for the `name` parameter of every selected test that uses the requesting fixture.

    Spark scheduling overhead dominates jobs on small data, so running them concurrently saves minutes. Each test
    calls `result()` on its future to get its own outcome and traceback.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in dict.fromkeys(names)}
