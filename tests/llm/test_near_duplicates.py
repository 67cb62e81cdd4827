"""Test that signatures estimate the probability Jaccard index and clusters match an all-pairs comparison."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shoptrail.llm.probminhash import (
    Shingles,
    probability_jaccard,
    signatures,
    weighted_shingles,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    generate_text,
    table,
    with_conflicting_columns,
)


def compute_shingle_weights(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    shingle_counts = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}


def reference_similarity(x, y):
    pairs = (
        Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
        if x.keys() & y.keys()
        else {}
    )
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pairs.items())
        for (a, b), n in pairs.items()
        if a and b
    )


def brute_force_clusters(rows):
    weights = [compute_shingle_weights(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        is_exact_match = (rows[left][1] or "") == (rows[right][1] or "")
        if right not in clusters[left] and (
            is_exact_match
            or reference_similarity(weights[left], weights[right]) > 0.8 - 1e-9
        ):
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    return [
        (i, min({ids[m] for m in cluster} - {None}, default=None), len(cluster))
        for i, cluster in zip(ids, clusters)
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(WORDS)
    return " ".join(words)


def build_corpus():
    """Build a corpus with a large near-threshold cluster, an edit chain, boilerplate, duplicates and a pair at exactly 0.8."""
    original = generate_text(1, 120)
    chain = [generate_text(2, 120)]
    boundary = WORDS[:54]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = [
        *(apply_random_edits(original, seed, seed % 5) for seed in range(90)),
        *(
            apply_random_edits(apply_random_edits(original, 4, 4), seed, 1)
            for seed in range(5)
        ),
        *chain,
        *(
            f"{generate_text(3, 80)} {generate_text(100 + seed, 8 + seed)}"
            for seed in range(25)
        ),
        *(generate_text(200 + seed % 10, 40) for seed in range(25)),
        *(" ".join(words) for words in (boundary, boundary[:44], boundary[11:])),
        *("la " * 400 + generate_text(300 + seed, 30) for seed in range(2)),
        "Short, Text",
        "short text!",
    ]
    return [*enumerate(random.Random(0).sample(texts, len(texts))), *EDGE_CASE_TEXTS]


def test_probability_jaccard_matches_reference():
    texts = [generate_text(seed, 20 + 30 * seed, ["a", "B"]) for seed in range(6)] + [
        "a b",
        "A b",
        None,
    ]
    shingles = weighted_shingles(pa.array(texts), 5)
    for left, right in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            compute_shingle_weights(texts[left]), compute_shingle_weights(texts[right])
        )
        assert probability_jaccard(
            shingles.of(left), shingles.of(right)
        ) == pytest.approx(expected)


@pytest.mark.parametrize("size", [2, 40, 30_000])
def test_signature_collision_rate_approximates_similarity(size):
    rng = np.random.default_rng(size)
    hashes = np.sort(rng.integers(0, 2**53, size + size // 2, dtype=np.uint64))
    all_hashes = np.concatenate([hashes[:size], hashes])
    shingles = Shingles(
        all_hashes,
        rng.exponential(size=len(all_hashes)),
        np.array([0, size, len(all_hashes)]),
    )
    left, right = signatures(shingles, 4_096)
    assert np.mean(left == right) == pytest.approx(
        probability_jaccard(shingles.of(0), shingles.of(1)), abs=0.03
    )


def test_clusters_match_brute_force(spark):
    assert_rows_equal(
        cluster_near_duplicates(with_conflicting_columns(table(spark, build_corpus()))),
        brute_force_clusters(build_corpus()),
    )


def test_clusters_match_brute_force_with_small_blocks_and_salted_joins(strained):
    clusters = cluster_near_duplicates(
        table(strained, build_corpus()), SimilarityConfig(block_bytes=6_000)
    )
    assert_rows_equal(clusters, brute_force_clusters(build_corpus()))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1, 200)),
        (1, apply_random_edits(generate_text(1, 200), 0, 1)),
        (None, generate_text(1, 200)),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), {rows[1], *EDGE_CASE_TEXTS} - {(902, "")}
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()
