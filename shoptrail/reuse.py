"""Materialization, checkpointing and caching of intermediate results, all tolerant of executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail.folders import TempFolderManager, create_scratch_folder, get_shared_root
from shoptrail.sizing import rows_per_task


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` in bytes, or 0 if it is known to be empty."""
    # Use a copy, because a DataFrame memoizes its optimized plan and would miss a cache that is set up afterwards.
    return int(
        rows.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate for `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def write_and_read(
    rows: DataFrame, path: str, divided_by: str | None = None
) -> DataFrame:
    """Write `rows` as a new Parquet table at `path`, which must not exist, and read it back."""
    rows.write.parquet(path, partitionBy=divided_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to a scratch table and read it back.

    Unlike a cache, the table survives executor loss, and downstream plans get size statistics and column pruning.
    """
    return write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


@contextmanager
def stored_meanwhile(
    rows: DataFrame, reader: SparkSession, prefix: str
) -> Iterator[DataFrame]:
    """Materialize `rows` exactly once to a temporary folder under `prefix`, deleted when the `with` block exits."""
    folder_manager = TempFolderManager(reader)
    folder = folder_manager.new(prefix)
    try:
        # Cap the rows per file: a scan cannot split a row group, and a default-sized one would hold millions of rows.
        rows.write.option("maxRecordsPerFile", rows_per_task(reader)).parquet(
            f"{folder}/rows"
        )
        yield reader.read.schema(rows.schema).parquet(f"{folder}/rows")
    finally:
        folder_manager.discard([folder])


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder to truncate lineage. Cheaper than `materialize` for iterative state."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Partitions lost with an executor are recomputed."""
    try:
        # Caching a DataFrame that is known to be empty would stop the optimizer from pruning the work on it.
        yield rows.persist() if estimated_bytes(rows) else rows
    finally:
        rows.unpersist()
