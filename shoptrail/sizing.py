"""Bound task size by scaling the number of tasks with the input.

Spark splits scans by compressed size and shuffles into a fixed number of partitions. The logs compress 10x or more
in Parquet, so a task that sorts or groups its partition would need gigabytes of memory, and more as the logs grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.shoptrail.rowsPerTask"
"""Target rows per initial shuffle partition under `bounded_tasks`. Adaptive execution coalesces small partitions."""

_DEFAULT_ROWS_PER_TASK = 250_000
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_BYTE_SETTING_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    # Lowered proportionally so that many small files are still packed into one task.
    "spark.sql.files.openCostInBytes": 256 * 2**10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

_LOCK = Lock()
# Per session: its original settings and the shuffle partition counts requested by its active contexts.
_ACTIVE_CONTEXTS: dict[object, tuple[dict[str, str | None], list[int]]] = {}


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or group."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Temporarily use small scan splits and enough shuffle partitions for `row_count` rows.

    Session settings that already give smaller tasks are kept. Contexts may overlap, even across threads: the highest
    partition count applies, and the last to exit restores the original settings. Only task sizes change, never results.
    """
    session = spark._jsparkSession
    num_partitions = ceil(row_count / rows_per_task(spark))
    with _LOCK:
        if session not in _ACTIVE_CONTEXTS:
            _ACTIVE_CONTEXTS[session] = {
                name: spark.conf.get(name, None)
                for name in (*_BYTE_SETTING_LIMITS, _INITIAL_PARTITIONS_SETTING)
            }, []
        original_conf, partition_counts = _ACTIVE_CONTEXTS[session]
        _apply_settings(
            spark,
            _compute_bounded_settings(
                spark, original_conf, max([num_partitions, *partition_counts])
            ),
        )
        partition_counts.append(num_partitions)
    try:
        yield
    finally:
        with _LOCK:
            partition_counts.remove(num_partitions)
            if not partition_counts:
                del _ACTIVE_CONTEXTS[session]
            _apply_settings(
                spark,
                (
                    _compute_bounded_settings(
                        spark, original_conf, max(partition_counts)
                    )
                    if partition_counts
                    else original_conf
                ),
            )


def _compute_bounded_settings(
    spark: SparkSession, original_conf: dict[str, str | None], num_partitions: int
) -> dict[str, str | None]:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        name: (
            min(limit, parse_bytes(original_conf[name]))
            if original_conf[name]
            else limit
        )
        for name, limit in _BYTE_SETTING_LIMITS.items()
    }
    settings[_INITIAL_PARTITIONS_SETTING] = max(
        num_partitions,
        int(
            original_conf[_INITIAL_PARTITIONS_SETTING]
            or spark.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    return {name: str(value) for name, value in settings.items()}


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
