"""Build a globally sorted index across archives, with the captures of each URL in chronological order.

Each input batch is sorted locally into a run. Spark range-partitions the rows by sort key, so each partition receives
a segment of every run; a loser tree then merges the segments. Partition boundaries can fall within one URL's history,
so a skewed page or host is split across several tasks.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.llm.tasks import SLICE_ROWS, Batches, map_batches
from shoptrail.operators.skew import get_shuffle_partitions
from shoptrail.reuse import materialize

Item = TypeVar("Item")

_SORT_COLUMNS = ["url_key", "timestamp", "page_order", "archive", "offset"]
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)(?:[^/?#@]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


def url_key(url: str) -> str:
    """The sort-friendly form of `url`: `https://www.Shop.example/a/?y=2&x=1#top` gives `example,shop)/a?x=1&y=2`.

    Text that is no URL with a host is only put in lower case.
    """
    match = _URL_PATTERN.fullmatch(url.lower())
    if match is None:
        return url.lower()
    host, port, path, query = match.groups("")
    host_key = ",".join(reversed(host.removeprefix("www.").split("."))) + (
        "" if port in ("", "80", "443") else f":{port}"
    )
    return f"{host_key}){path.rstrip('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def merge_capture_index(
    captures_df: DataFrame, captures_per_task: int = 500_000
) -> DataFrame:
    """Sort the output of `read_archives` by `url_key`, `timestamp`, `page_id` (nulls first), `archive` and `offset`.

    Adds `url_key`, `index_part` (partition id) and `index_line` (row number within the partition). Written as is,
    the result is a sorted index in which a lookup reads few files. Empty input gives an empty index.
    """
    records_df = captures_df.drop(
        "payload",
        "url_key",
        "page_order",
        "run",
        "run_line",
        "index_part",
        "index_line",
    )
    column_names = [*records_df.columns, "url_key"]
    base_schema = f"{records_df.schema.toDDL()}, url_key string"
    run_schema = f"{base_schema}, page_order long, run string, run_line int"
    runs_df = materialize(map_batches(records_df, _sort_runs, run_schema), "runs")
    num_partitions = max(
        get_shuffle_partitions(runs_df), math.ceil(runs_df.count() / captures_per_task)
    )

    def merge_partition(batches: Batches) -> Iterator[list]:
        if not (buffered_batches := list(batches)):
            return
        batch = pa.concat_batches(buffered_batches)
        run_ends = pc.run_end_encode(batch["run"]).run_ends.to_pylist()
        merged_keys = merge_runs(
            [
                _iter_sort_keys(batch, start, end)
                for start, end in zip([0, *run_ends], run_ends)
            ]
        )
        for offset in range(0, len(batch), SLICE_ROWS):
            chunk = batch.select(column_names).take(
                [key[-1] for key in islice(merged_keys, SLICE_ROWS)]
            )
            yield [
                *chunk.columns,
                np.full(len(chunk), TaskContext.get().partitionId()),
                offset + np.arange(len(chunk)),
            ]

    partitioned_df = runs_df.repartitionByRange(
        num_partitions, *_SORT_COLUMNS
    ).sortWithinPartitions("run", "run_line")
    return map_batches(
        partitioned_df,
        merge_partition,
        f"{base_schema}, index_part int, index_line long",
    )


def get_capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same canonical key as `url`, oldest first."""
    return index_df.filter(col("url_key") == url_key(url)).orderBy(
        "index_part", "index_line"
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge sorted `runs` with a loser tree, using one comparison per level per item. Items must not be None.

    Leaf `k + i` represents run `i` of `k`. Each internal node stores the run that lost the comparison there, so
    after the winner's item is emitted only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _sort_runs(batches: Batches) -> Iterator[list]:
    for batch in batches:
        url_keys = pa.array(
            [url_key(url) for url in batch["url"].to_pylist()], pa.string()
        )
        page_order = batch["page_id"].fill_null(np.iinfo(np.int64).min)
        keyed_batch = batch.append_column("url_key", url_keys).append_column(
            "page_order", page_order
        )
        run = keyed_batch.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        yield [*run.columns, pa.repeat(uuid.uuid4().hex, len(run)), np.arange(len(run))]


def _iter_sort_keys(
    batch: pa.RecordBatch, run_start: int, run_end: int
) -> Iterator[tuple]:
    """Yield the sort key of each row in `batch[run_start:run_end]`, with its row index appended."""
    for start in range(run_start, run_end, SLICE_ROWS):
        stop = min(start + SLICE_ROWS, run_end)
        yield from zip(
            *(batch[name][start:stop].to_pylist() for name in _SORT_COLUMNS),
            range(start, stop),
        )
