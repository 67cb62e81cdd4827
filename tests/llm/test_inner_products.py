"""Test that pruned top-k inner product search matches a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.llm.inner_products import quantize, top_inner_products
from tests.comparison import assert_rows_equal
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, rows, k):
    valid_rows = [
        (i, v) for i, v in rows if i is not None and v is not None and None not in v
    ]
    for query_id, query in (row for row in queries if row in valid_rows):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in valid_rows
            if i != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), i) for score, i in scores
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def generate_vectors(distribution):
    """Generate vectors that exercise norm pruning ("lengths"), coordinate pruning ("clusters") or tie-breaking ("ties")."""
    rng = np.random.default_rng(0)
    values = {
        "lengths": rng.normal(size=(2_000, 6)) * rng.lognormal(3, 1.5, size=(2_000, 1)),
        "clusters": 100 * np.eye(6)[rng.integers(6, size=2_000)]
        + rng.normal(size=(2_000, 6)) * 3,
        "ties": rng.integers(-1, 2, size=(2_000, 3)),
    }[distribution]
    return list(enumerate(values.astype(int).tolist()))


@pytest.mark.parametrize("shape", ["lengths", "clusters", "ties"])
def test_top_k_matches_brute_force(strained, shape):
    rows = generate_vectors(shape)
    queries = table(strained, rows[::20], VECTOR_SCHEMA)
    candidates = table(strained, rows, VECTOR_SCHEMA)
    actual = top_inner_products(
        queries, candidates, 7, slab_vectors=600, block_queries=40
    )
    assert_rows_equal(actual, brute_force_top_k(rows[::20], rows, 7))


@pytest.mark.parametrize("k", [2, 20])
def test_top_k_handles_edge_case_vectors(spark, k):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3, -4]),
        (3, []),
        (4, [0, 0]),
        (5, [7]),
        (6, [1, 1, 9]),
        (7, None),
    ]
    rows += [
        (8, [None, 1]),
        (None, [5, 5]),
        (9, [2**62, 1]),
        (10, [2**53 + 1, 0]),
        (-20, [-(2**62), 0]),
    ]
    vectors = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    assert_rows_equal(
        top_inner_products(vectors, vectors, k, slab_vectors=3),
        brute_force_top_k(rows, rows, k),
    )


def test_empty_tables(spark):
    one_row = table(spark, [(1, [1])], VECTOR_SCHEMA)
    empty = table(spark, [], VECTOR_SCHEMA)
    assert all(
        top_inner_products(*pair, 3).isEmpty()
        for pair in [(one_row, empty), (empty, one_row), (one_row, one_row)]
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings = table(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
    )
    expected = [(0, [32, -1]), (1, []), (2, None), (3, None), (4, None), (5, None)]
    assert_rows_equal(
        embeddings.select("vec_id", quantize(col("embedding"), 64)), expected
    )
