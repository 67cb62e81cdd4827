"""Remove benchmark passages from training documents by streaming their words through a suffix automaton."""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.arrays import (
    TokenizedTexts,
    flatten_bytes,
    split_words,
    find_token_boundaries,
)
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from shoptrail.llm.tasks import Batches, annotate, map_groups
from shoptrail.operators.skew import lookup_join
from shoptrail.reuse import materialize

_SPAN_TYPE = "struct<first_word: long, end_word: long, first_byte: int, end_byte: int>"
_MATCH_SCHEMA = f"n_words long, n_hit long, longest_match long, hit_spans array<{_SPAN_TYPE}>, item_ids array<string>"
_MATCH_DETAIL_COLUMNS = ["longest_match", "hit_spans", "item_ids"]
_MATCH_COLUMNS = ["n_words", "n_hit", *_MATCH_DETAIL_COLUMNS]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_item_share: float = 1.0,
    automaton_bytes: int = 1 << 20,
    automata_per_pass: int = 16,
) -> DataFrame:
    """Flag spans of `text` that match `min_words` consecutive words, or a `min_item_share` fraction, of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Adds `n_words`, `n_hit`,
    `longest_match` (the longest qualifying match within a single item, or 0), `hit_spans` (disjoint, end-exclusive word
    and byte ranges) and `item_ids` (sorted strings). Existing columns with these names are overwritten.

    Tasks build one automaton per roughly `automaton_bytes` of benchmark text; each is about ten times that size. Each
    pass broadcasts `automata_per_pass` automata and scans the corpus without a shuffle. If several passes are needed,
    earlier passes materialize only their hits, which feed the final pass through a single join. The result does not
    depend on the number of passes.

    Null and empty texts have no words, and texts are never truncated. Duplicate documents are each flagged, while
    duplicate items count once. An item with no words matches nothing; an item with a null ID still matches but is
    omitted from `item_ids`. If the benchmark is empty, no documents are flagged.
    """
    if min_words < 1 or not 0 < min_item_share <= 1:
        raise ValueError("min_words must be positive and min_item_share in (0, 1]")
    items = benchmark.select(col("item_id").cast("string"), "text").where(
        length("text") > 0
    )
    n_automata = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / automaton_bytes
        ),
    )
    bucketed_items = items.withColumn(
        "automaton", pmod(xxhash64("item_id", "text"), lit(n_automata))
    )
    n_passes = math.ceil(n_automata / automata_per_pass)

    def broadcast_pass_matchers(pass_idx: int) -> Broadcast:
        return _broadcast_matchers(
            bucketed_items.where(col("automaton") % n_passes == pass_idx),
            min_words,
            min_item_share,
        )

    hits = [
        _materialize_hits(docs, broadcast_pass_matchers(pass_idx))
        for pass_idx in range(n_passes - 1)
    ]
    return annotate(
        _join_hits(docs.drop(*_MATCH_COLUMNS), hits),
        partial(_scan_batch, broadcast_pass_matchers(n_passes - 1)),
        _MATCH_SCHEMA,
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.5, **match_options
) -> DataFrame:
    """Remove contaminated spans from `text` and drop documents whose fraction of matched words exceeds `max_hit_share`.

    Each span is replaced with `…`, which counts as a word, so the surrounding text cannot form a new match. Clean
    documents, including null texts, are unchanged. All columns are preserved except those `find_contamination` writes.
    """
    annotated_docs = find_contamination(docs, benchmark, **match_options)
    filtered_docs = annotated_docs.where(col("n_hit") <= max_hit_share * col("n_words"))
    spans = col("hit_spans")
    text_bytes = col("text").cast("binary")
    starts = concat(array(lit(0)), spans["end_byte"])
    ends = concat(spans["first_byte"], array(length(text_bytes)))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    cleaned_text = when(col("n_hit") > 0, array_join(clean_segments, "…")).otherwise(
        col("text")
    )
    return filtered_docs.withColumn("text", cleaned_text).drop(*_MATCH_COLUMNS)


@dataclass
class MatchResult:
    """Benchmark matches accumulated for one document."""

    longest_match: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    item_groups: set[frozenset] = field(default_factory=set)


class BenchmarkMatcher:
    """A suffix automaton over a set of benchmark items, with the word windows that count as contamination."""

    def __init__(self, items: pa.Table, min_words: int, min_item_share: float):
        words = split_words(items["text"].combine_chunks())
        tokens, vocabulary = pd.factorize(words.hashes)
        sequences = [
            tokens[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        labeled_sequences = [
            (
                item_id,
                sequence,
                min(min_words, math.ceil(min_item_share * len(sequence))),
            )
            for item_id, sequence in zip(items["item_id"].to_pylist(), sequences)
            if sequence
        ]
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(sequences)
        self._windows = self._automaton.windows(labeled_sequences)
        self._narrowest = min(
            (window_size for _, _, window_size in labeled_sequences), default=1
        )

    def search(
        self, words: TokenizedTexts, results: defaultdict[int, MatchResult]
    ) -> None:
        """Add each document's matches to `results`, keyed by document index.

        An out-of-vocabulary word resets the automaton, so only runs of in-vocabulary words are scanned, and only if
        they are at least as long as the smallest window.
        """
        tokens = self._vocabulary.get_indexer(words.hashes)
        starts, ends = find_token_boundaries(tokens >= 0, tokens >= 0, words.bounds)
        is_long_enough = ends - starts >= self._narrowest
        doc_indices = (
            np.searchsorted(words.bounds, starts[is_long_enough], side="right") - 1
        )
        for doc_idx, start, end in zip(
            doc_indices.tolist(),
            starts[is_long_enough].tolist(),
            ends[is_long_enough].tolist(),
        ):
            matches = self._automaton.matches(tokens[start:end].tolist())
            for end_word, (state, match_length) in enumerate(
                matches, start - int(words.bounds[doc_idx]) + 1
            ):
                for window_size, item_ids in self._windows[state]:
                    if window_size <= match_length:
                        result = results[doc_idx]
                        result.longest_match = max(result.longest_match, match_length)
                        result.spans.append((end_word - window_size, end_word))
                        result.item_groups.add(item_ids)


def _broadcast_matchers(
    items: DataFrame, min_words: int, min_item_share: float
) -> Broadcast:
    """Build one `BenchmarkMatcher` per `automaton` group in `items` and broadcast them as a list."""

    def build_matcher(batches: Batches) -> Iterator[list]:
        yield [
            [
                pickle.dumps(
                    BenchmarkMatcher(
                        pa.Table.from_batches(batches), min_words, min_item_share
                    )
                )
            ]
        ]

    serialized_matchers = map_groups(
        items.distinct(), "automaton", build_matcher, "matcher binary"
    ).collect()
    return items.sparkSession.sparkContext.broadcast(
        [pickle.loads(matcher) for (matcher,) in serialized_matchers]
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _materialize_hits(docs: DataFrame, matchers: Broadcast) -> DataFrame:
    """Materialize match details for texts with hits, keyed by `digest`, then destroy the `matchers` broadcast."""
    annotated_docs = annotate(
        docs.select("text"), partial(_scan_batch, matchers), _MATCH_SCHEMA
    )
    hits = materialize(
        annotated_docs.where(col("n_hit") > 0).select(
            _text_digest(), *_MATCH_DETAIL_COLUMNS
        ),
        "hits",
    )
    matchers.destroy()
    return hits


def _join_hits(docs: DataFrame, hits: Sequence[DataFrame]) -> DataFrame:
    """Left-join the hits from earlier passes onto `docs` by text digest.

    Duplicate texts have identical hits, so each `collect_set` holds at most one entry per pass.
    """
    if not hits:
        return docs
    array_aggs = (
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    hits_by_digest = reduce(DataFrame.union, hits).groupBy("digest")
    merged_hits = materialize(
        hits_by_digest.agg(F.max("longest_match").alias("longest_match"), *array_aggs),
        "hits",
    )
    keyed_docs = docs.select(_text_digest(), struct("*").alias("row"))
    return lookup_join(keyed_docs, merged_hits, "digest", "left").select(
        "row.*", *_MATCH_DETAIL_COLUMNS
    )


def _scan_batch(matchers: Broadcast, rows: pa.RecordBatch) -> list:
    words = split_words(rows["text"])
    results = defaultdict(MatchResult)
    if "hit_spans" in rows.schema.names:
        for doc_idx in np.flatnonzero(rows["hit_spans"].is_valid()).tolist():
            longest_match, spans, item_ids = (
                rows[name][doc_idx].as_py() for name in _MATCH_DETAIL_COLUMNS
            )
            results[doc_idx] = MatchResult(
                longest_match,
                [(s["first_word"], s["end_word"]) for s in spans],
                {frozenset(item_ids)},
            )
    for matcher in matchers.value:
        matcher.search(words, results)

    n_hit, longest_match = np.zeros((2, len(rows)), np.int64)
    spans, item_ids, text_offsets = (
        [[]] * len(rows),
        [[]] * len(rows),
        flatten_bytes(rows["text"])[1],
    )
    for doc_idx, result in results.items():
        starts, ends = np.array(_merge_spans(result.spans)).T
        byte_offsets = (
            words.starts[words.bounds[doc_idx] + starts],
            words.ends[words.bounds[doc_idx] + ends - 1],
        )
        spans[doc_idx] = list(
            zip(
                starts,
                ends,
                *(offsets - text_offsets[doc_idx] for offsets in byte_offsets),
            )
        )
        item_ids[doc_idx] = sorted(frozenset().union(*result.item_groups) - {None})
        n_hit[doc_idx], longest_match[doc_idx] = (
            ends - starts
        ).sum(), result.longest_match
    return [np.diff(words.bounds), n_hit, longest_match, spans, item_ids]


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
