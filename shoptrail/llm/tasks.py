"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.folders import create_file, create_scratch_folder
from shoptrail.llm.arrays import ROW_INDEX_BITS
from shoptrail.operators.skew import get_shuffle_partitions

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << int(ROW_INDEX_BITS)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

Batches = Iterator[pa.RecordBatch]


def configure_python_workers(df: DataFrame) -> None:
    """Ship this package to the Python workers of `df`'s session and limit their Arrow batch size.

    Several copies of each batch are held outside the executor's heap, where Spark cannot spill them. Unless the
    session already sets a limit, use one well below Spark's default.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    context = df.sparkSession.sparkContext
    shipped_paths = _shipped_archives(context)
    if shipped_paths:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{create_scratch_folder(df.sparkSession, 'code')}/shoptrail-{uuid.uuid4().hex}.zip"
    with closing(create_file(df.sparkSession, path)) as stream:
        stream.write(buffer.getvalue())
    context.addPyFile(path)
    shipped_paths.append(path)


@lru_cache(maxsize=1)
def _shipped_archives(context: SparkContext) -> list[str]:
    return []


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield each output batch as one array or list per column."""
    configure_python_workers(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        yield from (to_batch(columns, arrow_schema) for columns in func(batches))
        # Workers are reused across tasks, so release unused memory instead of holding it while idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Like `map_batches`, but call `func` once per value of the integer `key`, with rows sorted by `order_by`."""

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            for value, (start, end) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield value, batch.slice(start, end - start)

    def process_groups(batches: Batches) -> Iterator[Sequence]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(batch for _, batch in group)

    return map_batches(
        df.repartition(get_shuffle_partitions(df), key).sortWithinPartitions(
            key, *order_by
        ),
        process_groups,
        schema,
    )


def annotate(
    docs_df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each batch slice of `docs_df`, without a shuffle.

    Existing columns with the same names are replaced; all others pass through.
    """
    configure_python_workers(docs_df)
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = docs_df.drop(*added_schema.names).schema
    arrow_schema = to_arrow_schema(added_schema)
    passthrough_names = passthrough_schema.names

    def append_columns(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            columns = [
                *batch.select(passthrough_names).columns,
                *to_batch(func(batch), arrow_schema).columns,
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*passthrough_names, *arrow_schema.names]
            )

    return docs_df.mapInArrow(
        append_columns, StructType([*passthrough_schema, *added_schema])
    )


def to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting each to its type in `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slices(
    batches: Batches,
    *columns: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Batches:
    """Split `batches` into slices of at most `max_rows` rows and `max_bytes` bytes across `columns`.

    A row larger than `max_bytes` gets its own slice.
    """
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            for column in columns
        )
        row_ends = np.cumsum(row_bytes)
        start = 0
        while start < len(batch):
            rows_in_budget = (
                int(
                    np.searchsorted(
                        row_ends,
                        row_ends[start] - row_bytes[start] + max_bytes,
                        side="right",
                    )
                )
                - start
            )
            num_rows = min(max(rows_in_budget, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style `path` to a PyArrow file system usable in a task and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
