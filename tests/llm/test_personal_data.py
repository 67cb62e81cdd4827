"""Test PII detection: Viterbi decoding, regex matching and tagger generalisation. All personal data is synthetic."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.crf import LinearChainCRF, Lattice
from shoptrail.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    predict_spans,
)
from shoptrail.llm.queries import personal_data_tagger
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "4111111111111111",
    "b.c",
    "1.2",
    "255",
    "0256",
    "+1",
    "(555)",
    "0123456",
    *"a_@. -😀\n",
]
HELD_OUT_EXAMPLES = [
    ("We met Mrs. Zelda Quartermain on the pier.", "name", "Zelda Quartermain"),
    ("the doctor, Dr. Umberto Falk, agreed", "name", "Umberto Falk"),
    ("Her name is Ottilie Brandvold.", "name", "Ottilie Brandvold"),
    ("just call (555) 011-9034 tomorrow", "phone", "(555) 011-9034"),
    ("or use 555-018-2716 instead", "phone", "555-018-2716"),
    ("filed under 912-34-5678 last year", "id_number", "912-34-5678"),
    ("Send the box to 82 Heron Street.", "address", "82 Heron Street"),
    ("Mail me at wim at example dot com soon", "email", "wim at example dot com"),
]


def passes_luhn(digits):
    return (
        sum(
            int(c)
            for pos, d in enumerate(reversed(digits))
            for c in str(int(d) * (1 + pos % 2))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def find_reference_spans(text):
    matches = [
        (kind, m)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text or "")
    ]
    valid_spans = [
        (kind, *m.span())
        for kind, m in matches
        if REFERENCE_RULES[kind][1](m[0], re.sub("[^0-9]", "", m[0]))
    ]
    return sorted(valid_spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9).capitalize()}, {generate_text(-doc_id, 5)}. Vi so.",
        )
        for doc_id in range(300)
    ]
    return personal_data_tagger(table(spark, [*rows, *EDGE_CASE_TEXTS]))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 5, 5, 8, 13, 15])
    model = LinearChainCRF(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(9, size=(2, 15))
    emissions = model.emissions(features)
    best_tags = []
    marginals = np.zeros((15, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths, positions = [
            list(path) for path in product(range(3), repeat=end - start)
        ], np.arange(start, end)
        weights = np.exp(
            [
                emissions[positions, p].sum() + model.transitions[[0, *p][:-1], p].sum()
                for p in paths
            ]
        )
        best_tags += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    lattice = Lattice(bounds)
    actual_marginals, actual_counts = model.expectations(
        features[:, lattice.tokens], lattice
    )
    assert model.decode(features, bounds).tolist() == best_tags
    assert np.allclose(actual_marginals, marginals[lattice.tokens]) and np.allclose(
        actual_counts, transition_counts
    )


def test_tagger_detects_held_out_pii_and_ignores_clean_text(tagger):
    predictions = predict_spans(
        tagger, pa.array([text for text, _, _ in HELD_OUT_EXAMPLES])
    )
    spans = [
        [
            (kind, HELD_OUT_EXAMPLES[n][0][start:end])
            for kind, start, end in predictions[n]
        ]
        for n in range(len(HELD_OUT_EXAMPLES))
    ]
    assert (
        sum(span == [row[1:]] for span, row in zip(spans, HELD_OUT_EXAMPLES))
        >= len(HELD_OUT_EXAMPLES) - 1
    ), spans
    assert not predict_spans(
        tagger,
        pa.array(
            [f"{generate_text(seed, 30).capitalize()}." for seed in range(1_000, 1_200)]
        ),
    )


def test_regex_spans_match_reference(spark, tagger):
    rows = [
        (seed, "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=120)))
        for seed in range(300)
    ]
    results = find_personal_data(
        with_conflicting_columns(table(spark, [*rows, *EDGE_CASE_TEXTS])), tagger
    ).collect()
    spans = [
        (row.doc_id, [span[:3] for span in row.personal_data if span.by_pattern])
        for row in results
    ]
    assert {kind for _, doc_spans in spans for kind, *_ in doc_spans} == set(
        REFERENCE_RULES
    )
    assert_rows_equal(
        spans,
        [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
        + [(i, []) for i, _ in EDGE_CASE_TEXTS],
    )


def test_tagger_false_positives_are_not_masked(spark, tagger):
    texts = [
        "The number 5555555555554445 was declined.",
        "Paid with card 4111 1111 1111 1112 yesterday.",
        "The request came from 203.0.913.57 at night.",
        "write to " + "at " * 20_000,
    ]
    assert {0, 1, 2} <= predict_spans(tagger, pa.array(texts)).keys()
    assert_rows_equal(
        mask_personal_data(table(spark, list(enumerate(texts))), tagger),
        enumerate(texts),
    )


def test_tagger_detects_adjacent_card_numbers_missed_by_regex(spark, tagger):
    text = "Both 4012888888881881 5200828282828210 were used."
    assert find_reference_spans(text) == []
    assert_rows_equal(
        mask_personal_data(table(spark, [(1, text)]), tagger),
        [(1, "Both [CARD] [CARD] were used.")],
    )


def test_masking_replaces_only_pii_spans(spark, tagger):
    long_text = f"{'x' * 300_000} {generate_text(1, 50_000)}"
    rows = [
        (1, "Grüße 😀 an ada.k@example.org,\nMr. Ivo Stark: 192.0.2.1"),
        (2, f"{long_text} +1 (555) 010-1234"),
    ]
    masked = [
        (1, "Grüße 😀 an [EMAIL],\nMr. [NAME]: [IP]"),
        (2, f"{long_text} [PHONE]"),
    ]
    assert_rows_equal(
        mask_personal_data(table(spark, [*rows, *EDGE_CASE_TEXTS]), tagger),
        [*masked, *EDGE_CASE_TEXTS],
    )
    assert_rows_equal(
        mask_personal_data(table(spark, [(1, None)]), tagger), [(1, None)]
    )
    assert mask_personal_data(table(spark, []), tagger).isEmpty()
