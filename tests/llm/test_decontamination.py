"""Test suffix automaton matching against a brute-force sliding window, and the removal of contaminated spans."""

from __future__ import annotations

import math
import pickle
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.decontamination import (
    BenchmarkMatcher,
    decontaminate,
    find_contamination,
)
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

SMALL_VOCABULARY = ["a", "A,", "b.", "é"]


def tokenize(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, min_words, min_item_share):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        width = min(min_words, math.ceil(min_item_share * len(words)))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index[words[start : start + width]].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (i, i + width)
            for width in set(map(len, ngram_index))
            for i in range(len(words) - width + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        item_ids = {
            item_id for start, end in spans for item_id in ngram_index[words[start:end]]
        } - {None}
        yield doc_id, len(words), len(
            {pos for span in spans for pos in range(*span)}
        ), sorted(map(str, item_ids))


@settings(database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_the_longest_match(items, text):
    lengths = [
        length
        for _, length in SuffixAutomaton(item.encode() for item in items).matches(
            text.encode()
        )
    ]
    suffix_matches = [
        [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        ]
        for end in range(31)
    ]
    assert lengths == [
        max(matches, default=0) for matches in suffix_matches[1 : len(text) + 1]
    ]


@pytest.mark.parametrize(
    ("min_words", "share", "automaton_bytes", "per_pass"),
    [
        (10, 1.0, 1 << 20, 16),
        (10, 1.0, 400, 16),
        (10, 1.0, 400, 1),
        (10, 1.0, 100, 5),
        (7, 0.6, 900, 1),
    ],
)
def test_contamination_matches_brute_force(
    strained, min_words, share, automaton_bytes, per_pass
):
    items = [
        (item_id, generate_text(item_id, 4 + item_id, SMALL_VOCABULARY))
        for item_id in range(25)
    ]
    items += [
        items[3],
        (30, items[20][1]),
        (31, None),
        (32, "?!"),
        (33, "One"),
        (None, "no id at all"),
    ]
    rows = [
        *(
            (doc_id, generate_text(100 + doc_id, 5 * doc_id, SMALL_VOCABULARY))
            for doc_id in range(80)
        ),
        *items[:25],
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(table(strained, rows))
    benchmark = table(strained, items, "benchmark")
    actual = find_contamination(
        docs, benchmark, min_words, share, automaton_bytes, per_pass
    )
    assert_rows_equal(
        actual.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(rows, items, min_words, share),
    )


def test_removes_contaminated_spans_without_creating_new_matches(spark):
    item = generate_text(1, 14)
    other_item = generate_text(2, 12)
    filler = generate_text(3, 40)
    head = " ".join(item.split()[:7])
    tail = " ".join(item.split()[7:])
    rows = [
        (1, f"Ü {item}. {filler} ({other_item})"),
        (2, f"{item} and more"),
        (3, f"{head} {other_item} {tail}"),
        *EDGE_CASE_TEXTS,
    ]
    docs = table(spark, rows)
    benchmark = table(spark, [(1, item), (2, other_item)], "benchmark")
    assert (
        find_contamination(docs, benchmark).filter("doc_id = 1").first().longest_match
        == 14
    )
    cleaned = decontaminate(docs, benchmark)
    assert_rows_equal(
        cleaned, [(1, f"Ü …. {filler} (…)"), (3, f"{head} … {tail}"), *EDGE_CASE_TEXTS]
    )
    assert find_contamination(cleaned, benchmark).filter("n_hit > 0").isEmpty()


def test_serialized_matcher_size_is_bounded():
    texts = [generate_text(seed, 40) for seed in range(500)]
    matcher = BenchmarkMatcher(
        pa.table({"item_id": list(map(str, range(500))), "text": texts}), 10, 1.0
    )
    assert len(pickle.dumps(matcher)) < 6 * len("".join(texts).encode())


def test_empty_tables(spark):
    assert_rows_equal(
        decontaminate(table(spark, [(1, "a b")]), table(spark, [], "benchmark")),
        [(1, "a b")],
    )
    assert decontaminate(
        table(spark, []), table(spark, [(1, "a")], "benchmark")
    ).isEmpty()
