"""Sequence packing that places similar documents next to each other in the training data.

Each document's token counts are feature-hashed into a vector and projected to a few dimensions. Documents are sorted
along a Hilbert curve through that space, concatenated, and split into fixed-length sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    owners,
)
from shoptrail.llm.tasks import Batches, map_batches, slices
from shoptrail.llm.tokens import sanitized_text, encoder_for, broadcast_tokenizer
from shoptrail.operators.prefix_sums import with_exclusive_prefix_sum
from shoptrail.reuse import materialize

_FEATURE_BITS = 9
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    eos_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and split them into pieces that fill sequences in Hilbert order.

    Each piece has a `doc_id`, a `start` and `length` within the document's `doc_tokens` tokens, a `sequence_id` and an
    `offset` within that sequence, and its token `ids` as little-endian uint32. Every sequence but the last is full.

    A null or empty text produces only `eos_id`, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Ties on the Hilbert key are broken by id, which also spreads
    a large group of duplicates across many tasks. Other columns are ignored; empty input produces no pieces.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "text"):
            ids, bounds = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], eos_id
            )
            yield [
                batch["doc_id"],
                document_hilbert_keys(ids, bounds, dimensions),
                np.diff(bounds),
                to_binary_array(ids, bounds),
            ]

    def split_documents(batches: Batches) -> Iterator[list]:
        return (
            _split_at_sequence_boundaries(batch, sequence_length)
            for batch in slices(batches, "ids")
        )

    encoded_schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    encoded = map_batches(
        docs.select("doc_id", sanitized_text()), encode, encoded_schema
    )
    materialized = materialize(
        encoded.withColumn("row_no", monotonically_increasing_id()), "tokens"
    )
    positions = with_exclusive_prefix_sum(
        materialized.drop("ids"),
        ["curve_key", "doc_id", "row_no"],
        col("doc_tokens"),
        "position",
    )
    positioned_docs = materialized.join(
        positions.select("row_no", "position").hint("shuffle_hash"), "row_no"
    )
    return map_batches(
        positioned_docs.select("doc_id", "doc_tokens", "position", "ids"),
        split_documents,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded with `pad_id` and its pieces' `doc_ids` and `offsets`."""

    def pad_sequences(batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "ids"):
            data, bounds = flatten_bytes(batch["ids"])
            padded = np.full((len(batch), sequence_length), pad_id, np.int32)
            padded[np.arange(sequence_length) < np.diff(bounds)[:, None] // 4] = (
                np.frombuffer(data, "<u4")
            )
            ids = pa.FixedSizeListArray.from_arrays(padded.ravel(), sequence_length)
            yield [batch["sequence_id"], ids, batch["doc_ids"], batch["offsets"]]

    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
    return map_batches(
        sequences,
        pad_sequences,
        "sequence_id long, ids array<int>, doc_ids array<long>, offsets array<long>",
    )


def document_hilbert_keys(
    ids: np.ndarray, bounds: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the Hilbert key of each document `ids[bounds[i]:bounds[i + 1]]`. Documents must not be empty."""
    n_features = 1 << _FEATURE_BITS
    bits = min(16, 63 // dimensions)
    features = ids.astype(np.uint32) * np.uint32(
        GOLDEN_RATIO_64 >> np.uint64(32)
    ) >> np.uint32(32 - _FEATURE_BITS)
    counts = np.bincount(
        owners(bounds) * n_features + features, minlength=(len(bounds) - 1) * n_features
    ).reshape(-1, n_features)
    # Square roots of relative frequencies form a unit vector and keep the most frequent tokens from dominating.
    vectors = np.sqrt(counts / np.diff(bounds)[:, None])
    signs = np.where(
        mix64(
            np.arange(1, n_features * dimensions + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        & np.uint64(1),
        1.0,
        -1.0,
    )
    points = (np.tanh(vectors @ signs.reshape(n_features, dimensions) / 2) + 1) / 2
    return hilbert_keys(np.rint(points * ((1 << bits) - 1)).astype(np.int64), bits)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of `cells` (Skilling, "Programming the Hilbert curve")."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1 == 1
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(in_upper_half, low_mask, swap_bits)
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code: each bit of the index is the parity of the bits seen so far.
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys


def _split_at_sequence_boundaries(batch: pa.RecordBatch, sequence_length: int) -> list:
    positions = batch["position"].to_numpy()
    doc_tokens = batch["doc_tokens"].to_numpy()
    first_sequence = positions // sequence_length
    doc_ends = positions + doc_tokens
    piece_bounds = lengths_to_offsets(
        (doc_ends - 1) // sequence_length - first_sequence + 1
    )
    doc_idx = owners(piece_bounds)
    sequence_ids = (
        first_sequence[doc_idx] + np.arange(len(doc_idx)) - piece_bounds[doc_idx]
    )
    piece_positions = np.maximum(positions[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
        - piece_positions
    )
    data, _ = flatten_bytes(batch["ids"])
    ids = to_binary_array(
        np.frombuffer(data, f"<u{len(data) // doc_tokens.sum()}").astype("<u4"),
        lengths_to_offsets(lengths),
    )
    starts = piece_positions - positions[doc_idx]
    offsets = piece_positions % sequence_length
    return [
        batch["doc_id"].take(doc_idx),
        starts,
        lengths,
        ids,
        doc_tokens[doc_idx],
        sequence_ids,
        offsets,
    ]
