"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant, its dishes are the bigrams that start with that
word, and customers are bigram occurrences. All restaurants share one parent, the root, which has a uniform base
distribution. Table counts are Gibbs sampled, and a token's probability is its predictive probability averaged over the
sweeps after burn-in.

Nothing is pruned, and no word or bigram lookup table is broadcast or collected. Counts are partitioned in three ways:

- a *block* is a few megabytes of documents; it emits its bigrams and receives their scores;
- a *cell* is a hash partition of bigrams, so even the most frequent word is spread evenly across all cells;
- a *shard* is a hash partition of words; it aggregates their counts from the cells and samples the root's table counts.

In each sweep, cells resample their table counts using the previous sweep's totals, then shards update the totals.
Each sweep is written to shared storage. Random generators are seeded from the configured seed, the sweep number and
the cell or shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import partial, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from shoptrail.llm import parcels
from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    NON_WHITESPACE,
    lengths_to_offsets,
    owners,
    ranges,
    split_words,
)
from shoptrail.llm.parcels import Message, dispatch_messages, store
from shoptrail.llm.seating import PitmanYorPrior, sample_table_counts
from shoptrail.llm.tasks import Batches, map_batches, map_groups, slices

# Sentinel hash for the end-of-text token, also used as the start-of-text context.
_END_TOKEN = np.uint64(0)
_MAX_DOCUMENTS_PER_BLOCK = 1 << 16
_DISH_BATCH_SIZE = 1 << 16
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for both model levels, Gibbs sampler settings, and partition sizes in bytes of text per block and cell."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=1.0)
    root: PitmanYorPrior = PitmanYorPrior(discount=0.6, strength=1.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    base_smoothing: float = 0.1
    block_bytes: int = 8 << 20
    cell_bytes: int = 20 << 20


class _MessageKind(IntEnum):
    """Message payload types, in delivery order."""

    DOCUMENTS = auto()  # block to itself: document IDs, held-out flags and lengths
    PAIRS = auto()  # block to cell: distinct bigrams and their training counts
    WORDS = (
        auto()
    )  # cell to shard: words, their counts, and table counts of bigrams seen once
    VOCABULARY = (
        auto()
    )  # shard to itself: aggregated WORDS counts, constant across sweeps
    REPEATED = auto()  # cell to itself: bigrams seen more than once, and their words
    DISHES = auto()  # cell to itself: all of its bigrams
    TABLES = auto()  # cell to itself: table counts of the repeated bigrams in one sweep
    TALLY = auto()  # cell to shard: TABLES counts, summed by context and by word
    TOTALS = (
        auto()
    )  # shard to itself: per-word context table counts, root customer counts and root table counts
    SUMS = auto()  # shard to driver: root totals, summed over the shard's words
    REPLY = auto()  # shard to cell: totals for the words the cell requested
    PLACES = (
        auto()
    )  # cell to itself: postings that map its bigrams to the documents of a block
    SCORES = auto()  # cell to block: partial document scores


class _RootTotals(NamedTuple):
    """Totals across all words after a sweep."""

    customers: int
    tables: int
    tokens: int
    vocabulary: int

    def predict(
        self,
        prior: PitmanYorPrior,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
    ) -> np.ndarray:
        return prior.predict(
            customer_counts,
            table_counts,
            self.customers,
            self.tables,
            1 / (self.vocabulary + 1),
        )


def score_documents(
    docs: DataFrame, held_out: Column, sampling: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score the full `text` of every document.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns one row per document with
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability
    under an additively smoothed unigram baseline), `score` (log10 probability under the model) and `perplexity`.

    A null or empty text contains only the end token. A null `held_out` is treated as true. Duplicate rows and rows with
    a null ID are included in training and scoring. All unknown words share one vocabulary entry, so every score is 0
    when there is no training data. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)).alias("held_out"),
        "text",
    )
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    n_cells = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / sampling.cell_bytes),
    )
    # Sort so that a retried task produces the same blocks.
    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    emit_bigrams = partial(
        _emit_bigrams, cells=n_cells, block_bytes=sampling.block_bytes
    )
    block_messages = map_batches(
        sorted_texts,
        lambda batches: parcels.encode_messages(emit_bigrams(batches)),
        parcels.MESSAGE_SCHEMA,
    )
    corpus_state = store(
        dispatch_messages(block_messages, partial(_aggregate_bigrams, n_cells)),
        "dishes",
    )

    sweeps: list[DataFrame] = []
    roots: list[_RootTotals] = []
    for sweep in range(1 + sampling.burn_in + sampling.samples):
        root = roots[-1] if roots else None
        cell_inbox = _union_by_kind(
            [corpus_state, *sweeps[-1:]],
            _MessageKind.REPEATED,
            _MessageKind.TABLES,
            _MessageKind.REPLY,
        )
        partial_counts = dispatch_messages(
            cell_inbox,
            partial(_resample_context_tables, sampling, sweep, root, n_cells),
        )
        shard_inbox = partial_counts.union(
            _shard_state(sweeps, 1)
            if sweeps
            else _union_by_kind([corpus_state], _MessageKind.WORDS)
        )
        sweeps.append(
            store(
                dispatch_messages(
                    shard_inbox, partial(_resample_root_tables, sampling, sweep, root)
                ),
                "sweep",
            )
        )
        shard_totals = parcels.decode_messages(
            _union_by_kind(sweeps[-1:], _MessageKind.SUMS).toArrow().to_batches()
        )
        roots.append(
            _RootTotals(
                *sum(
                    (message.arrays[0] for message in shard_totals),
                    np.zeros(4, np.int64),
                ).tolist()
            )
        )

    post_burn_in = slice(-sampling.samples, None)
    word_stats = dispatch_messages(
        _union_by_kind([corpus_state], _MessageKind.WORDS).union(
            _shard_state(sweeps, sampling.samples)
        ),
        _emit_word_stats,
    )
    bigram_state = _union_by_kind(
        [corpus_state, *sweeps[post_burn_in]],
        _MessageKind.DISHES,
        _MessageKind.TABLES,
        _MessageKind.PLACES,
    )
    partial_scores = dispatch_messages(
        bigram_state.union(word_stats),
        partial(_score_bigrams, sampling, roots[post_burn_in]),
    )
    block_inbox = partial_scores.union(
        _union_by_kind([corpus_state], _MessageKind.DOCUMENTS)
    )
    return map_groups(
        block_inbox, "target", _sum_document_scores, _SCORE_SCHEMA, ["kind", "sender"]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(roots[0].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _union_by_kind(message_dfs: Sequence[DataFrame], *kinds: _MessageKind) -> DataFrame:
    return reduce(DataFrame.union, message_dfs).where(
        col("kind").isin([int(kind) for kind in kinds])
    )


def _shard_state(sweeps: Sequence[DataFrame], last_n: int) -> DataFrame:
    return _union_by_kind(sweeps[:1], _MessageKind.VOCABULARY).union(
        _union_by_kind(sweeps[-last_n:], _MessageKind.TOTALS)
    )


def _emit_bigrams(batches: Batches, cells: int, block_bytes: int) -> Iterator[Message]:
    for block_idx, rows in enumerate(
        slices(
            batches, "text", max_bytes=block_bytes, max_rows=_MAX_DOCUMENTS_PER_BLOCK
        )
    ):
        yield from _emit_block_bigrams(
            rows, TaskContext.get().partitionId() << 32 | block_idx, cells
        )


def _emit_block_bigrams(
    rows: pa.RecordBatch, block_id: int, cells: int
) -> Iterator[Message]:
    vocabulary, lengths, bigrams, doc_freqs, doc_indices, term_freqs = _count_bigrams(
        rows
    )
    held_out, id_is_null = (
        flags.to_numpy(zero_copy_only=False)
        for flags in (rows["held_out"], rows["doc_id"].is_null())
    )
    yield Message(
        _MessageKind.DOCUMENTS,
        block_id,
        block_id,
        (rows["doc_id"].fill_null(0).to_numpy(), id_is_null, held_out, lengths),
    )

    posting_offsets = lengths_to_offsets(doc_freqs)[:-1]
    train_counts = np.add.reduceat(term_freqs * ~held_out[doc_indices], posting_offsets)
    cell_ids = (
        vocabulary[bigrams // len(vocabulary)] * GOLDEN_RATIO_64
        + vocabulary[bigrams % len(vocabulary)]
    ) >> np.uint64(16)
    cell_ids = (cell_ids % np.uint64(cells)).astype(np.min_scalar_type(cells))
    order = np.argsort(cell_ids, kind="stable")
    for bigram_indices in np.split(order, np.flatnonzero(np.diff(cell_ids[order])) + 1):
        vocab_indices, (context_ids, word_ids) = _dense_reindex(
            np.stack(np.divmod(bigrams[bigram_indices], len(vocabulary))),
            len(vocabulary),
        )
        cell_id = cell_ids[bigram_indices[0]]
        posting_indices = ranges(
            posting_offsets[bigram_indices], doc_freqs[bigram_indices]
        )
        yield Message(
            _MessageKind.PAIRS,
            cell_id,
            block_id,
            (
                _delta_encode(vocabulary[vocab_indices]),
                _delta_encode(context_ids),
                word_ids,
                train_counts[bigram_indices],
            ),
        )
        yield Message(
            _MessageKind.PLACES,
            cell_id,
            block_id,
            (
                doc_freqs[bigram_indices],
                doc_indices[posting_indices],
                term_freqs[posting_indices],
            ),
        )


def _count_bigrams(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Build an inverted index of the bigrams in a block.

    Returns the sorted vocabulary, document lengths, distinct bigrams, each bigram's document frequency, and the
    document index and term frequency of each posting.
    """
    tokenized_chunks = (
        split_words(chunk["text"], NON_WHITESPACE) for chunk in slices([rows], "text")
    )
    tokens, lengths = zip(
        *(
            (np.insert(w.hashes, w.bounds[1:], _END_TOKEN), np.diff(w.bounds) + 1)
            for w in tokenized_chunks
        )
    )
    (tokens, vocabulary), lengths = pd.factorize(
        np.concatenate(tokens), sort=True
    ), np.concatenate(lengths)
    tokens += np.roll(tokens, 1) * len(vocabulary)
    tokens, term_freqs = np.unique(
        tokens * len(rows) + owners(lengths_to_offsets(lengths)), return_counts=True
    )
    posting_offsets = np.flatnonzero(np.diff(tokens // len(rows), prepend=-1))
    posting_arrays = (
        np.diff(posting_offsets, append=len(tokens)),
        tokens % len(rows),
        term_freqs,
    )
    return (
        vocabulary,
        lengths,
        tokens[posting_offsets] // len(rows),
        *(values.astype(np.int32) for values in posting_arrays),
    )


def _aggregate_bigrams(shards: int, inbox: Iterator[Message]) -> Iterator[Message]:
    cell_id, by_kind, postings = _group_messages_by_kind(inbox)
    yield from by_kind[_MessageKind.DOCUMENTS]
    if not by_kind[_MessageKind.PAIRS]:
        return
    block_ids = [message.sender for message in by_kind[_MessageKind.PAIRS]]
    words, bigrams, train_counts = _align_vocabularies(by_kind.pop(_MessageKind.PAIRS))
    bigrams, bigram_indices = _merge_sorted_runs(bigrams)
    bigram_counts = _sum_by_key(
        np.concatenate(bigram_indices), train_counts, len(bigrams)
    )
    bigram_indices_by_block = dict(zip(block_ids, bigram_indices))
    for message in postings:
        yield message._replace(
            arrays=(
                _delta_encode(bigram_indices_by_block[message.sender]),
                *message.arrays,
            )
        )

    (context_ids, word_ids), is_singleton, is_repeated = (
        np.divmod(bigrams, len(words)),
        bigram_counts == 1,
        bigram_counts > 1,
    )
    yield Message(
        _MessageKind.DISHES,
        cell_id,
        cell_id,
        (_delta_encode(context_ids), word_ids, bigram_counts),
    )
    vocab_indices, repeated_bigrams = _dense_reindex(
        np.stack([context_ids[is_repeated], word_ids[is_repeated]]), len(words)
    )
    yield Message(
        _MessageKind.REPEATED,
        cell_id,
        cell_id,
        (
            words[vocab_indices],
            _delta_encode(repeated_bigrams[0]),
            repeated_bigrams[1],
            bigram_counts[is_repeated],
        ),
    )
    static_counts = (
        _sum_by_key(context_ids, is_singleton, len(words)),
        _sum_by_key(word_ids, is_singleton, len(words)),
        _sum_by_key(word_ids, bigram_counts, len(words)),
    )
    yield from _route_to_shards(
        _MessageKind.WORDS, cell_id, shards, words, *static_counts
    )


def _align_vocabularies(
    messages: Sequence[Message],
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the merged vocabulary, each block's bigrams re-encoded against it, and the concatenated training counts."""
    word_deltas, context_deltas, next_word_ids, train_counts = zip(
        *(message.arrays for message in messages)
    )
    words, id_maps = _merge_sorted_runs([np.cumsum(deltas) for deltas in word_deltas])
    vocab_size = np.int64(len(words))
    bigrams = [
        id_map[np.cumsum(deltas)] * vocab_size + id_map[word_ids]
        for id_map, deltas, word_ids in zip(id_maps, context_deltas, next_word_ids)
    ]
    return words, bigrams, np.concatenate(train_counts)


def _resample_context_tables(
    sampling: SamplerConfig,
    sweep: int,
    root: _RootTotals | None,
    shards: int,
    inbox: Iterator[Message],
) -> Iterator[Message]:
    cell_id, by_kind, _ = _group_messages_by_kind(inbox)
    words, context_deltas, word_ids, bigram_counts = by_kind[_MessageKind.REPEATED][
        0
    ].arrays
    context_ids, table_counts = np.cumsum(context_deltas), np.ceil(
        np.sqrt(bigram_counts)
    ).astype(np.int64)
    if by_kind[_MessageKind.REPLY]:
        (table_counts,) = by_kind[_MessageKind.TABLES][0].arrays
        context_tables, root_customers, root_tables = _concat_payloads(
            by_kind[_MessageKind.REPLY]
        )
        # Exclude the bigram's own tables from the root's customers, and cap the root's table count at the remaining
        # customers plus one for the bigram's first table.
        other_customers = root_customers[word_ids] - table_counts
        parent_prob_step = 1 / (sampling.root.strength + root.customers)
        parent_probs = root.predict(
            sampling.root,
            other_customers,
            np.minimum(root_tables[word_ids], other_customers + 1),
        )
        rng = np.random.default_rng(
            [sampling.seed, sweep, cell_id, _MessageKind.TABLES]
        )
        table_counts = sample_table_counts(
            bigram_counts,
            context_tables[context_ids] - table_counts,
            parent_probs,
            parent_prob_step,
            sampling.contexts,
            rng,
        )
    yield Message(_MessageKind.TABLES, cell_id, sweep, (table_counts,))
    partial_counts = (
        _sum_by_key(ids, table_counts, len(words)) for ids in (context_ids, word_ids)
    )
    yield from _route_to_shards(
        _MessageKind.TALLY, cell_id, shards, words, *partial_counts
    )


def _resample_root_tables(
    sampling: SamplerConfig,
    sweep: int,
    root: _RootTotals | None,
    inbox: Iterator[Message],
) -> Iterator[Message]:
    shard_id, by_kind, _ = _group_messages_by_kind(inbox)
    yield from by_kind[_MessageKind.TABLES]
    if by_kind[_MessageKind.WORDS]:
        received_words, *columns = _concat_payloads(by_kind[_MessageKind.WORDS])
        words, (word_indices,) = _merge_sorted_runs([received_words])
        static_counts = (
            _sum_by_key(word_indices, column, len(words)) for column in columns
        )
        by_kind[_MessageKind.VOCABULARY] = [
            Message(
                _MessageKind.VOCABULARY, shard_id, shard_id, (words, *static_counts)
            )
        ]
        yield from by_kind[_MessageKind.VOCABULARY]
    if not by_kind[_MessageKind.VOCABULARY]:
        return
    words, *static_counts, word_counts = by_kind[_MessageKind.VOCABULARY][0].arrays
    context_tables, root_customers = word_totals = np.array(static_counts, np.int64)
    word_indices = [
        np.searchsorted(words, message.arrays[0])
        for message in by_kind[_MessageKind.TALLY]
    ]
    for message, indices in zip(by_kind[_MessageKind.TALLY], word_indices):
        word_totals[:, indices] += message.arrays[1:]
    root_tables = np.sign(root_customers)
    if root is not None:
        other_tables = root.tables - by_kind[_MessageKind.TOTALS][0].arrays[2].astype(
            np.int64
        )
        rng = np.random.default_rng(
            [sampling.seed, sweep, shard_id, _MessageKind.TOTALS]
        )
        uniform_probs = np.full(len(words), 1 / (root.vocabulary + 1))
        root_tables *= sample_table_counts(
            root_customers, other_tables, uniform_probs, 0, sampling.root, rng
        )
    shard_totals = _RootTotals(
        root_customers.sum(),
        root_tables.sum(),
        word_counts.sum(),
        np.count_nonzero(word_counts),
    )
    yield Message(
        _MessageKind.TOTALS,
        shard_id,
        sweep,
        (context_tables, root_customers, root_tables),
    )
    yield Message(_MessageKind.SUMS, shard_id, shard_id, (np.array(shard_totals),))
    for message, indices in zip(by_kind[_MessageKind.TALLY], word_indices):
        yield Message(
            _MessageKind.REPLY,
            message.sender,
            shard_id,
            (context_tables[indices], root_customers[indices], root_tables[indices]),
        )


def _emit_word_stats(inbox: Iterator[Message]) -> Iterator[Message]:
    """Send each cell the counts of its words, followed by their totals for each sample."""
    shard_id, by_kind, _ = _group_messages_by_kind(inbox)
    words, *_, word_counts = by_kind[_MessageKind.VOCABULARY][0].arrays
    columns = [
        word_counts,
        *(
            column
            for sample in by_kind[_MessageKind.TOTALS]
            for column in sample.arrays
        ),
    ]
    for message in by_kind[_MessageKind.WORDS]:
        word_indices = np.searchsorted(words, message.arrays[0])
        yield Message(
            _MessageKind.REPLY,
            message.sender,
            shard_id,
            tuple(column[word_indices] for column in columns),
        )


def _score_dishes(
    sampling: SamplerConfig,
    roots: Sequence[_RootTotals],
    by_kind: dict[int, list[Message]],
) -> list[np.ndarray]:
    """Return the unknown-word flag, unigram baseline score and model score for each bigram in a cell."""
    context_deltas, word_ids, bigram_counts = by_kind.pop(_MessageKind.DISHES)[0].arrays
    context_ids, (word_counts, *word_totals) = np.cumsum(
        context_deltas
    ), _concat_payloads(by_kind.pop(_MessageKind.REPLY))
    table_counts = np.sign(bigram_counts)
    probs = np.zeros(len(word_ids))
    for sample_idx, (root, tables_message) in enumerate(
        zip(roots, by_kind.pop(_MessageKind.TABLES), strict=True)
    ):
        context_tables, root_customers, root_tables = word_totals[
            3 * sample_idx : 3 * sample_idx + 3
        ]
        table_counts[bigram_counts > 1] = tables_message.arrays[0]
        parent_probs = root.predict(sampling.root, root_customers, root_tables)
        for batch in (
            slice(start, start + _DISH_BATCH_SIZE)
            for start in range(0, len(word_ids), _DISH_BATCH_SIZE)
        ):
            # Every token has exactly one successor, so a context's customer count equals its word count.
            context_args = (
                word_counts[context_ids[batch]],
                context_tables[context_ids[batch]],
                parent_probs[word_ids[batch]],
            )
            probs[batch] += sampling.contexts.predict(
                bigram_counts[batch], table_counts[batch], *context_args
            ) / len(roots)
    smoothing = sampling.base_smoothing
    root = roots[0]
    unigram_scores = np.log10(
        (word_counts + smoothing) / (root.tokens + smoothing * (root.vocabulary + 1))
    )
    return [
        (word_counts == 0)[word_ids],
        unigram_scores[word_ids],
        np.log10(probs, out=probs),
    ]


def _score_bigrams(
    sampling: SamplerConfig, roots: Sequence[_RootTotals], inbox: Iterator[Message]
) -> Iterator[Message]:
    cell_id, by_kind, postings = _group_messages_by_kind(inbox)
    bigram_metrics = _score_dishes(sampling, roots, by_kind)
    for message in postings:
        bigram_deltas, doc_freqs, doc_indices, term_freqs = message.arrays
        bigram_indices, unique_doc_indices = np.repeat(
            np.cumsum(bigram_deltas), doc_freqs
        ), np.flatnonzero(np.bincount(doc_indices))
        n_unknown, *scores = (
            np.bincount(doc_indices, values[bigram_indices] * term_freqs)[
                unique_doc_indices
            ]
            for values in bigram_metrics
        )
        yield Message(
            _MessageKind.SCORES,
            message.sender,
            cell_id,
            (_delta_encode(unique_doc_indices), n_unknown.astype(np.int64), *scores),
        )


def _sum_document_scores(batches: Batches) -> Iterator[list]:
    inbox = parcels.decode_messages(batches)
    doc_ids, id_is_null, held_out, lengths = next(inbox).arrays
    n_unknown, base_score, score = totals = np.zeros((3, len(doc_ids)))
    for message in inbox:
        totals[:, np.cumsum(message.arrays[0])] += message.arrays[1:]
    yield [
        pa.array(doc_ids, mask=id_is_null > 0),
        held_out > 0,
        lengths,
        lengths - n_unknown.astype(np.int64),
        base_score,
        score,
    ]


def _group_messages_by_kind(
    inbox: Iterator[Message],
) -> tuple[int, defaultdict[int, list[Message]], Iterator[Message]]:
    """Return the target ID, its messages grouped by kind, and an iterator over its `PLACES` messages.

    `PLACES` messages are streamed rather than buffered because a frequent bigram has a very large number of postings.
    """
    by_kind = defaultdict(list)
    for message in inbox:
        if message.kind == _MessageKind.PLACES:
            return message.target, by_kind, chain([message], inbox)
        by_kind[message.kind].append(message)
    return message.target, by_kind, inbox


def _route_to_shards(
    kind: _MessageKind,
    cell_id: int,
    shards: int,
    words: np.ndarray,
    *columns: np.ndarray,
) -> Iterator[Message]:
    """Range-partition the sorted `words` and their `columns` by hash, emitting one contiguous slice per target shard."""
    shard_ids, starts = np.unique(
        words // np.uint64((2**64 - 1) // shards), return_index=True
    )
    for shard_id, (start, end) in zip(shard_ids, pairwise([*starts, len(words)])):
        yield Message(
            kind,
            shard_id,
            cell_id,
            tuple(column[start:end] for column in (words, *columns)),
        )


def _merge_sorted_runs(
    runs: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted, deduplicated union of the sorted `runs`, and each run's indices into that union."""
    keys = np.concatenate(runs)
    order = np.argsort(keys, kind="stable")
    keys, inverse = keys[order], np.empty(len(keys), np.int32)
    is_first = np.append(True, keys[1:] != keys[:-1])
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], np.split(inverse, np.cumsum([len(run) for run in runs])[:-1])


def _dense_reindex(ids: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct `ids` and each element's index into them. All IDs must be below `upper_bound`."""
    is_used = np.zeros(upper_bound, bool)
    id_map = np.empty(upper_bound, np.int64)
    is_used[ids] = True
    unique_ids = np.flatnonzero(is_used)
    id_map[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, id_map[ids]


def _concat_payloads(messages: Sequence[Message]) -> list[np.ndarray]:
    return [
        np.concatenate(column)
        for column in zip(*(message.arrays for message in messages))
    ]


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    return np.bincount(keys, values, n_keys).astype(np.int64)


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode ascending values; the small differences compress well. Decode with a cumulative sum."""
    return np.diff(sorted_values, prepend=sorted_values.dtype.type(0))
