"""Test the sampler's distribution, and that the language model is valid and beats unigrams on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shoptrail.llm.language_model import SamplerConfig, score_documents
from shoptrail.llm.seating import (
    MAX_EXACT_CUSTOMERS,
    PitmanYorPrior,
    sample_table_counts,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    generate_text,
    table,
    with_conflicting_columns,
)

FAST_SAMPLING = SamplerConfig(burn_in=0, samples=2, block_bytes=20_000)
PRIOR = PitmanYorPrior(0.7, 2.0)


def drawn(n_customers, parent_probability, parent_step=0.0, count=20_000):
    repeated_args = [
        np.full(count, value) for value in (n_customers, 5, parent_probability)
    ]
    return sample_table_counts(
        *repeated_args, parent_step, PRIOR, np.random.default_rng(1)
    )


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def test_sampled_table_counts_match_enumerated_distribution():
    seatings = [([1], 1.0)]
    for _ in range(5):
        at_existing_table = [
            ([*s[:k], n + 1, *s[k + 1 :]], w * (n - 0.7))
            for s, w in seatings
            for k, n in enumerate(s)
        ]
        at_new_table = [
            ([*s, 1], w * (2 + 0.7 * (5 + len(s))) * (0.1 + 0.01 * len(s)))
            for s, w in seatings
        ]
        seatings = at_existing_table + at_new_table
    weights = np.bincount([len(s) for s, _ in seatings], [w for _, w in seatings])
    assert np.bincount(drawn(6, 0.1, 0.01)) / 20_000 == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("parent_probability", [0.001, 0.1, 0.5])
def test_approximate_sampler_matches_exact_sampler_at_threshold(parent_probability):
    exact, approx = (
        drawn(MAX_EXACT_CUSTOMERS + offset, parent_probability, count=2_000).mean()
        for offset in (0, 1)
    )
    assert approx == pytest.approx(exact, rel=0.15)


def test_counts_and_unigram_scores_are_exact_and_model_beats_baseline(strained):
    def generate_markov_text(seed):
        rng, word_ids = random.Random(seed), [0]
        for _ in range(150):
            word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % 200)
        return " ".join(WORDS[word_id] for word_id in word_ids)

    rows = [
        *((doc_id, generate_markov_text(doc_id)) for doc_id in range(100)),
        *EDGE_CASE_TEXTS[:-1],
        (910, EDGE_CASE_TEXTS[-1][1]),
    ]
    scored = score_documents(
        with_conflicting_columns(table(strained, rows)),
        col("doc_id") % 10 == 0,
        FAST_SAMPLING,
    ).collect()
    train_counts = Counter(
        token for doc_id, text in rows if (doc_id or 0) % 10 for token in tokenize(text)
    )
    total, expected = train_counts.total(), []
    for doc_id, text in rows:
        counts = [train_counts[token] for token in tokenize(text)]
        unigram_score = math.fsum(
            math.log10((count + 0.1) / (total + 0.1 * (len(train_counts) + 1)))
            for count in counts
        )
        expected.append(
            (
                doc_id,
                not (doc_id or 0) % 10,
                len(counts),
                sum(map(bool, counts)),
                total,
                unigram_score,
            )
        )
    assert_rows_equal([row[:6] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)
    # Each word has three equally likely successors, so perplexity should be near 3, versus about 200 for unigrams.
    assert all(
        3 < row.perplexity < 3.6
        for row in scored
        if row.held_out and row.n_tokens == 152
    )


def test_scores_match_kneser_ney_when_table_counts_are_deterministic(spark):
    rows = [(1, "a b c"), (0, "a c z")]
    scores = {
        row.doc_id: row.score
        for row in score_documents(table(spark, rows), col("doc_id") == 0).collect()
    }
    p_oov = (1 + 0.6 * 4) / 5 / 5
    p_unigram = (1 - 0.6) / 5 + p_oov
    p_bigram = (1 - 0.85 + 1.85 * p_unigram) / 2
    backoff = 1.85 / 2
    expected = {
        1: 4 * math.log10(p_bigram),
        0: math.log10(p_bigram * backoff * p_unigram * backoff * p_oov * p_unigram),
    }
    assert scores == pytest.approx(expected)


def test_scores_are_independent_of_partitioning(spark):
    docs = table(
        spark, [(doc_id, generate_text(doc_id, 300, WORDS[:4])) for doc_id in range(30)]
    )
    held_out = col("doc_id") < 3
    single_block_scores = score_documents(
        docs.coalesce(1), held_out, replace(FAST_SAMPLING, block_bytes=1 << 20)
    ).collect()
    assert_rows_equal(
        score_documents(docs, held_out, replace(FAST_SAMPLING, block_bytes=5_000)),
        single_block_scores,
    )
    assert all(4 < row.perplexity < 4.2 for row in single_block_scores)


def test_empty_training_set_and_empty_input(spark):
    scored = score_documents(table(spark, [(1, "a b")]), lit(True), FAST_SAMPLING)
    assert_rows_equal(scored, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_documents(table(spark, []), lit(False), FAST_SAMPLING).isEmpty()
