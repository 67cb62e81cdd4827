"""Parquet tables with idempotent writes that are safe to retry after a failure.

Plain Parquet has no transactions and no merge. Here every write goes to a new folder and is committed once Spark
writes its success marker; an already committed write is skipped. Nothing is overwritten, so a job that fails at any
point leaves the table in its last committed state. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, nullif, row_number
from pyspark.sql.types import StructType

from shoptrail.folders import TempFolderManager, is_file, list_names
from shoptrail.reuse import cached, fits_broadcast
from shoptrail.sizing import bounded_tasks
from shoptrail.sources.tables import empty_table

_COMPACTION_SPANS = (16, 256, 4_096)
_SUPERSEDED_FOLDERS_TO_RETAIN = 16
# Parquet skips data at page level, so small pages let a lookup skip nearly all rows outside its time range.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


def write_with_success_marker(
    df: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> None:
    """Write `df` to a new `folder`, with the success marker that `has_success_marker` checks for."""
    marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    df.write.mode("append").options(**marker_options, **(options or {})).parquet(folder)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a committed write."""
    return is_file(spark, f"{folder}/_SUCCESS")


def _read_folders(
    spark: SparkSession, schema: StructType | str, folders: Sequence[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_table(spark, schema)
    )


def _null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` with `keys_df` on all columns of `keys_df`, using null-safe equality."""
    keys_df = keys_df if fits_broadcast(keys_df) else keys_df.distinct()
    renamed_df = keys_df.toDF(*(f"_other_{name}" for name in keys_df.columns))
    conditions = (
        col(name).eqNullSafe(col(f"_other_{name}")) for name in keys_df.columns
    )
    return df.join(renamed_df, reduce(and_, conditions), "left_semi")


class SetTable:
    """A plain Parquet table of distinct rows, optionally partitioned by the string column `divided_by`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, divided_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.divided_by = divided_by

    def _has_files(self) -> bool:
        return any(
            not name.startswith(("_", "."))
            for name in list_names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return _read_folders(
            self.spark, self.schema, [self.path] if self._has_files() else []
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows that are not yet stored. Only the partitions in `df` are read; no file is rewritten."""
        stored_df = self.read()
        if self.divided_by and self._has_files():
            stored_df = _prune_by_period(stored_df, df, self.divided_by)
        new_df = (
            df.withColumn("_stored", lit(False))
            .unionByName(stored_df.withColumn("_stored", lit(True)))
            .groupBy(df.columns)
            .agg(bool_or("_stored").alias("_stored"))
            .filter(~col("_stored"))
            .drop("_stored")
        )
        # Nearly every row is its own group, so each task holds all of its input rows in memory.
        with bounded_tasks(df.sparkSession, df.unionByName(stored_df).count()):
            if self.divided_by:
                new_df.hint("rebalance", self.divided_by).write.parquet(
                    self.path, "append", self.divided_by
                )
            else:
                new_df.write.parquet(self.path, "append")


def _prune_by_period(
    stored_df: DataFrame, keys_df: DataFrame, period_col: str
) -> DataFrame:
    """Filter `stored_df` to the periods in `keys_df`, with a predicate that is pushed down to the scan.

    A period is a time bucket such as a day or an hour. The number collected scales with the time range, not the traffic.
    """
    periods = [row[0] for row in keys_df.select(period_col).distinct().collect()]
    in_periods = col(period_col).isin(
        [period for period in periods if period is not None]
    )
    return stored_df.filter(
        in_periods | col(period_col).isNull() if None in periods else in_periods
    )


class RunTable:
    """An append-only table that accepts at most one write per run ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _run_folder(self, run_id: str) -> str:
        return f"{self.path}/run={quote(run_id, safe='')}"

    def _finished(self, run_folder: str) -> list[str]:
        attempts = (
            f"{run_folder}/{name}" for name in list_names(self.spark, run_folder)
        )
        return [
            attempt for attempt in attempts if has_success_marker(self.spark, attempt)
        ][:1]

    def has(self, run_id: str) -> bool:
        """Return whether the run has a committed write."""
        return bool(self._finished(self._run_folder(run_id)))

    def append(self, df: DataFrame, run_id: str) -> None:
        """Write `df` under `run_id`, unless that run already has a committed write."""
        if not self.has(run_id):
            write_with_success_marker(
                df,
                TempFolderManager(self.spark).new(
                    f"{self._run_folder(run_id)}/attempt="
                ),
            )

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the rows of one run, or of all runs if `run_id` is None."""
        if run_id is None:
            run_folders = [
                f"{self.path}/{name}" for name in list_names(self.spark, self.path)
            ]
        else:
            run_folders = [self._run_folder(run_id)]
        return _read_folders(
            self.spark,
            self.schema,
            [attempt for folder in run_folders for attempt in self._finished(folder)],
        )


class _TablePart(NamedTuple):
    first: int
    last: int
    folder: str


class VersionedTable:
    """A table written with increasing version numbers, such as the batch IDs of a stream.

    Writes are incremental. To avoid opening one folder per version on read, every 16th version first compacts the
    previous 16, and likewise every 256th and 4,096th. Rows are sorted by their first column. If that is a time
    period (`by_period`), a read with `matching` scans only the matching periods. Tables that are only read in
    full can disable `sort`, so that write tasks do not have to buffer their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by_period: bool = False,
        sort: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.by_period = by_period
        self.sort = sort
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._stored_schema = StructType.fromDDL(f"{schema}, _version bigint")
        self._folders = TempFolderManager(spark)
        self._finished: set[str] = set()
        self._superseded: list[str] = []

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next((part.last for part in self._parts()), None)

    def has(self, version: int) -> bool:
        """Return whether `version` or a later one has been committed."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def append(self, df: DataFrame, version: int) -> None:
        """Append `df` as `version`."""
        if not self.has(version):
            self._compact_before(version)
            self._write_part(df.withColumn("_version", lit(version)), version, version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents with `df` as of `version`."""
        if not self.has(version):
            previous_parts = self._parts()
            first_version = previous_parts[-1].first if previous_parts else version
            self._write_part(
                df.withColumn("_version", lit(version)), first_version, version
            )
            self._retire(previous_parts)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot `before` the version being processed.

        If `matching` is given, filter the rows with a null-safe semi-join on all of its columns.
        """
        parts = self._parts(before)
        df = self._read_parts(parts)
        if matching is not None and parts:
            if self.by_period and not fits_broadcast(df):
                df = _prune_by_period(df, matching, self.columns[0])
            df = _null_safe_semi_join(df, matching)
        return self._present(self._newest(df) if len(parts) > 1 else df).select(
            self.columns
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by `version`, which must be the latest version."""
        return self._read_parts(
            [part for part in self._parts() if part.last == version]
        ).select(self.columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        return df

    def _present(self, df: DataFrame) -> DataFrame:
        return df

    def _parts(self, before: int | None = None) -> list[_TablePart]:
        """List the committed parts that together cover each version exactly once, latest first."""
        matches = (
            re.fullmatch(r"v(-?\d+)_(-?\d+)_\w+", name)
            for name in list_names(self.spark, self.path)
        )
        candidates = [
            _TablePart(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]
        parts = []
        for part in sorted(candidates, key=lambda part: (-part.last, part.first)):
            if before is not None and part.last >= before:
                continue
            if part.folder in self._finished or has_success_marker(
                self.spark, part.folder
            ):
                self._finished.add(part.folder)
                parts.append(part)
                before = part.first
        return parts

    def _read_parts(self, parts: Sequence[_TablePart]) -> DataFrame:
        return _read_folders(
            self.spark, self._stored_schema, [part.folder for part in parts]
        )

    def _write_part(self, df: DataFrame, first_version: int, last_version: int) -> None:
        typed_df = df.to(self._stored_schema)
        folder = self._folders.new(f"{self.path}/v{first_version}_{last_version}_")
        write_with_success_marker(
            typed_df.sortWithinPartitions(self.columns[0]) if self.sort else typed_df,
            folder,
            _PARQUET_PAGE_OPTIONS,
        )

    def _compact_before(self, version: int) -> None:
        span = max(
            (span for span in _COMPACTION_SPANS if version % span == 0), default=0
        )
        parts = (
            [part for part in self._parts() if part.first >= version - span]
            if span
            else []
        )
        if len(parts) > 1:
            self._write_part(
                self._newest(self._read_parts(parts)), parts[-1].first, parts[0].last
            )
            self._retire(parts)

    def _retire(self, parts: Sequence[_TablePart]) -> None:
        """Mark `parts` as superseded and delete expired folders, retaining recent ones so active readers can finish."""
        self._superseded += [part.folder for part in parts]
        retain_count = max(len(parts), _SUPERSEDED_FOLDERS_TO_RETAIN)
        expired, self._superseded = (
            self._superseded[:-retain_count],
            self._superseded[-retain_count:],
        )
        self._folders.discard(expired)
        self._finished.difference_update(expired)


class KeyedTable(VersionedTable):
    """A versioned table with one row per key and last-write-wins semantics.

    The `key` columns come first. A row whose first value column is null is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        value_schema: str,
        by_period: bool = False,
    ):
        super().__init__(spark, path, f"{key}, {value_schema}", by_period)
        self.key = StructType.fromDDL(key).fieldNames()
        self.values = self.columns[len(self.key) :]

    def upsert(
        self, df: DataFrame, version: int, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert `df`, and delete the keys in `instead_of` that are missing from it."""
        if instead_of is not None:
            df = df.join(instead_of.select(self.key), self.key, "full")
        self.append(df, version)

    def combined_with(
        self, df: DataFrame, version: int, aggregates: Sequence[Column] = ()
    ) -> DataFrame:
        """For each key in `df`, apply `aggregates` (sums by default) to its rows and the row stored before `version`."""
        stored_df = self.read(before=version, matching=df.select(self.key))
        return self.aggregate(df.select(self.columns).union(stored_df), aggregates)

    def merge(self, df: DataFrame, version: int, aggregates: Sequence[Column]) -> None:
        """Merge `df` into the stored rows using `aggregates`, which must be safe to reapply to partial results."""
        if self.has(version):
            return
        if self.last_version() is None or fits_broadcast(df):
            self.append(self.combined_with(df, version, aggregates), version)
        else:
            with cached(self.aggregate(df, aggregates)) as partial_df:
                self.append(
                    self.combined_with(partial_df, version, aggregates), version
                )

    def add(self, deltas: DataFrame, version: int) -> None:
        """Add signed `deltas` to the stored counts. A key whose first count drops to 0 is deleted."""
        self.merge(deltas, version, ())

    def aggregate(self, df: DataFrame, aggregates: Sequence[Column] = ()) -> DataFrame:
        """Aggregate `df` by key. Defaults to sums, where a first sum of 0 becomes null (a tombstone)."""
        first_col, *other_cols = self.values
        sums = [
            nullif(F.sum(first_col), lit(0)).alias(first_col),
            *(F.sum(name).alias(name) for name in other_cols),
        ]
        return df.groupBy(self.key).agg(*(aggregates or sums))

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(col(self.values[0]).isNotNull())
