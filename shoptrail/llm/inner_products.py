"""Exact top-k inner product search over integer vectors, with norm-based and coordinate-based pruning.

Follows Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product".
Candidates are sorted by descending L2 norm (the `length` column) and partitioned into slabs, one per task, which are
split into buckets. Each query first searches the slab with the largest norms. Its k-th best score there is a lower
bound (the `floor` column), and the query is then routed only to the remaining slabs that could reach that bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.tasks import configure_python_workers
from shoptrail.operators.prefix_sums import with_exclusive_prefix_sum
from shoptrail.operators.ranking import top_k
from shoptrail.reuse import materialize

_VECTORS_PER_BUCKET = 256
_FOCUS_COORDINATES = 3
# Below this cosine, a coordinate's feasible range is too wide for effective pruning.
_COORDINATE_PRUNING_THRESHOLD = 0.9
# Relax bounds by this tolerance so rounding errors cannot prune a valid result.
_PRUNING_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if the vector is null or has a null or non-finite component."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slab_vectors: int = 16_384,
    block_queries: int = 1024,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Rows where either is null are dropped, and other columns are
    ignored. Candidates with the query's own ID are excluded, and ties are broken by ascending `vec_id`. Neither
    candidates nor queries are deduplicated. Vectors with fewer dimensions are zero-padded, and scores are clamped to
    the int64 range. If either input is empty, the result is empty. Each task holds one slab and one block of queries.
    """
    configure_python_workers(candidates)
    sort_keys = [desc("length"), "vec_id", "row_no"]
    ranked_candidates = with_exclusive_prefix_sum(
        _with_norms(candidates), sort_keys, lit(1), "place"
    )
    slab_id = floor(col("place") / slab_vectors).alias("slab")
    slabs = materialize(
        ranked_candidates.select(slab_id, "vec_id", "vector", "length"), "slabs"
    )
    queries_with_norms = materialize(_with_norms(queries), "queries")
    n_blocks = max(1, math.ceil(queries_with_norms.count() / block_queries))

    def search_slabs(routed_queries: DataFrame, target_slabs: DataFrame) -> DataFrame:
        query_blocks = routed_queries.withColumn(
            "block", pmod(xxhash64("row_no"), lit(n_blocks)).cast("int")
        )
        replicated_slabs = target_slabs.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        cogrouped = query_blocks.groupBy("slab", "block").cogroup(
            replicated_slabs.groupBy("slab", "block")
        )
        schema = "row_no long, query_id long, vec_id long, score long"
        return cogrouped.applyInArrow(
            lambda query_block, slab: search_slab(query_block, slab, k), schema
        )

    unbounded_queries = queries_with_norms.withColumns(
        {"slab": lit(0).cast("long"), "floor": lit(_INT64_INFO.min)}
    )
    initial_matches = materialize(
        search_slabs(unbounded_queries, slabs.filter("slab = 0")), "seeds"
    )
    min_scores = initial_matches.groupBy("row_no").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = queries_with_norms.join(min_scores, "row_no", "left").withColumn(
        "floor", coalesce("floor", lit(_INT64_INFO.min))
    )
    slab_max_norms = sorted(
        slabs.filter("slab > 0").groupBy("slab").agg(F.max("length")).collect()
    )
    unpruned_norms = F.filter(
        lit(
            np.array(
                [norm * (1 + _PRUNING_TOLERANCE) for _, norm in slab_max_norms],
                np.float64,
            )
        ),
        lambda max_norm: max_norm * col("length") >= col("floor"),
    )
    # Slabs are sorted by descending norm, so the unpruned slabs form a prefix.
    target_slab_id = explode(
        transform(unpruned_norms, lambda _, idx: (idx + 1).cast("long"))
    )
    matches = initial_matches.union(
        search_slabs(
            bounded_queries.withColumn("slab", target_slab_id), slabs.filter("slab > 0")
        )
    )
    top_matches = top_k(matches, k, [desc("score"), "vec_id"], per=["row_no"])
    return top_matches.select(
        "query_id", col("rank_no").alias("rank"), "vec_id", "score"
    )


def _with_norms(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return (
        typed_vectors.withColumn("length", sqrt(squared_norm))
        .dropna()
        .withColumn("row_no", monotonically_increasing_id())
    )


@dataclass(frozen=True)
class _VectorBatch:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> _VectorBatch:
        return _VectorBatch(self.ids[rows], self.values[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def search_slab(query_block: pa.Table, slab: pa.Table, k: int) -> pa.Table:
    """Return the top `k` vectors in `slab` for each query in `query_block`, excluding scores below the query's `floor`."""
    queries, candidates = _to_vector_batches(
        query_block, slab.sort_by([("length", "descending"), ("vec_id", "ascending")])
    )
    min_scores = query_block["floor"].to_numpy().copy()
    top_matches = np.empty((3, 0), np.int64)
    for start in range(0, len(slab), _VECTORS_PER_BUCKET):
        bucket = candidates[start : start + _VECTORS_PER_BUCKET]
        min_cosines = (
            min_scores
            / np.maximum(queries.lengths * bucket.lengths[0], _PRUNING_TOLERANCE)
            - _PRUNING_TOLERANCE
        )
        norm_search_indices = np.flatnonzero(
            min_cosines < _COORDINATE_PRUNING_THRESHOLD
        )
        coord_search_indices = np.flatnonzero(
            (min_cosines >= _COORDINATE_PRUNING_THRESHOLD) & (min_cosines <= 1)
        )
        if not len(norm_search_indices) and not len(coord_search_indices):
            break
        matches = [
            top_matches,
            _search_by_length(queries, norm_search_indices, bucket, min_scores),
            _search_by_coordinates(
                queries, coord_search_indices, bucket, min_scores, min_cosines
            ),
        ]
        query_idx, vec_id, score = merged = np.concatenate(matches, axis=1)
        order = np.lexsort((vec_id, ~score, query_idx))
        order = order[vec_id[order] != queries.ids[query_idx[order]]]
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_matches = merged[:, order[rank < k]]
        kth_indices = order[rank == k - 1]
        min_scores[query_idx[kth_indices]] = score[kth_indices]
    query_idx, vec_id, score = top_matches
    row_no = query_block["row_no"].to_numpy()[query_idx]
    return pa.table(
        {
            "row_no": row_no,
            "query_id": queries.ids[query_idx],
            "vec_id": vec_id,
            "score": score,
        }
    )


def _search_by_length(
    queries: _VectorBatch,
    query_indices: np.ndarray,
    bucket: _VectorBatch,
    min_scores: np.ndarray,
) -> np.ndarray:
    """Score the candidates in `bucket` whose norm is large enough to reach at least one selected query's minimum score."""
    selected_queries = queries[query_indices]
    min_norm = (
        min_scores[query_indices]
        / np.maximum(selected_queries.lengths, _PRUNING_TOLERANCE)
    ).min(initial=np.inf)
    candidates = bucket[bucket.lengths * (1 + _PRUNING_TOLERANCE) >= min_norm]
    dtype = _select_exact_dtype(selected_queries, candidates)
    scores = _to_long(
        selected_queries.values.astype(dtype) @ candidates.values.astype(dtype).T
    )
    rows, columns = np.nonzero(scores >= min_scores[query_indices, None])
    return np.stack(
        [query_indices[rows], candidates.ids[columns], scores[rows, columns]]
    )


def _search_by_coordinates(
    queries: _VectorBatch,
    query_indices: np.ndarray,
    bucket: _VectorBatch,
    min_scores: np.ndarray,
    min_cosines: np.ndarray,
) -> np.ndarray:
    """Score the candidates whose angle to each of a query's dominant axes is close enough to the query's own angle."""
    selected_queries = queries[query_indices]
    directions = selected_queries.directions()
    candidate_angles = np.arccos(bucket.directions().clip(-1, 1)).T
    max_angles = np.arccos(min_cosines[query_indices])[:, None] + _PRUNING_TOLERANCE
    feasible = np.ones((len(query_indices), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES].T:
        query_angles = np.arccos(
            directions[np.arange(len(query_indices)), axes].clip(-1, 1)
        )
        feasible &= np.abs(candidate_angles[axes] - query_angles[:, None]) <= max_angles
    dtype = _select_exact_dtype(selected_queries, bucket)
    matches = [np.empty((3, 0), np.int64)]
    for row in np.flatnonzero(feasible.any(axis=1)):
        candidates = bucket[feasible[row]]
        scores = _to_long(
            candidates.values.astype(dtype) @ selected_queries.values[row].astype(dtype)
        )
        scored_candidates = np.stack(
            [np.full(len(scores), query_indices[row]), candidates.ids, scores]
        )
        matches.append(scored_candidates[:, scores >= min_scores[query_indices[row]]])
    return np.concatenate(matches, axis=1)


def _to_vector_batches(*tables: pa.Table) -> list[_VectorBatch]:
    vector_columns = [table["vector"].combine_chunks() for table in tables]
    dims_per_table = [vectors.value_lengths().to_numpy() for vectors in vector_columns]
    max_dim = max(dims.max(initial=0) for dims in dims_per_table)
    padded = [np.zeros((len(dims), max_dim), np.int64) for dims in dims_per_table]
    for matrix, vectors, dims in zip(padded, vector_columns, dims_per_table):
        matrix[np.arange(max_dim) < dims[:, None]] = vectors.flatten().to_numpy()
    return [
        _VectorBatch(t["vec_id"].to_numpy(), matrix, t["length"].to_numpy())
        for t, matrix in zip(tables, padded)
    ]


def _select_exact_dtype(left: _VectorBatch, right: _VectorBatch) -> type:
    """Return float64 if it is guaranteed to represent every partial sum exactly, otherwise `object` (Python ints)."""
    return (
        np.float64
        if left.lengths.max(initial=0) * right.lengths.max(initial=0) < 2**52
        else object
    )


def _to_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)
