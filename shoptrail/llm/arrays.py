"""Vectorized NumPy helpers for hashing, ragged ranges and batch tokenization without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
"""Lookup table of word bytes for splitting on any non-alphanumeric ASCII character."""

NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
"""Lookup table of word bytes for splitting on ASCII whitespace."""

ROW_INDEX_BITS = np.uint64(11)
"""Number of bits that `count_hashes_per_row` reserves for the row index in each packed 64-bit key."""

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array with the given `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and their offsets. Nulls are treated as empty."""
    _, offsets_buffer, data = (
        filled := values.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data`, split at the given element `offsets`."""
    byte_offsets = offsets.astype(np.int64) * memoryview(data).itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def pack_prefix_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each `data[start:start + length]` into a little-endian integer."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each `data[start:end]`."""
    lengths = ends - starts
    hashes = (
        mix64(pack_prefix_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_indices] - 1) // 8
    block_offsets = 8 * ranges(1, extra_block_counts)
    range_indices = np.repeat(long_indices, extra_block_counts)
    blocks = mix64(
        pack_prefix_bytes(
            data,
            starts[range_indices] + block_offsets,
            lengths[range_indices] - block_offsets,
        )
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(extra_block_counts)[:-1],
    )
    return mix64(hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word hashes and byte spans for a batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    """Byte offset of each word, relative to the start of the first text."""
    ends: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes = ALPHANUMERIC) -> TokenizedTexts:
    """Tokenize each text into maximal runs of `word_bytes` and hash the tokens after ASCII lowercasing."""
    data, text_offsets = flatten_bytes(texts)
    token_mask = np.frombuffer(data.translate(word_bytes), bool)
    starts, ends = find_token_boundaries(token_mask, token_mask, text_offsets)
    return TokenizedTexts(
        hash_byte_ranges(data.lower(), starts, ends),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def find_token_boundaries(
    token_mask: np.ndarray, merge_mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the tokens in `token_mask`. Adjacent `merge_mask` bytes share a token."""
    is_boundary = np.ones(len(token_mask) + 1, bool)
    is_boundary[1:-1] = ~(merge_mask[1:] & merge_mask[:-1])
    is_boundary[text_offsets] = True
    return (
        np.flatnonzero(token_mask & is_boundary[:-1]),
        np.flatnonzero(token_mask & is_boundary[1:]) + 1,
    )


def count_hashes_per_row(
    row_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, hash) pairs and their counts. Hashes lose their low `ROW_INDEX_BITS`."""
    shift = np.uint64(64) - ROW_INDEX_BITS
    packed_keys, counts = np.unique(
        row_indices.astype(np.uint64) << shift | hashes >> ROW_INDEX_BITS,
        return_counts=True,
    )
    return (
        (packed_keys >> shift).astype(np.int64),
        packed_keys << ROW_INDEX_BITS >> ROW_INDEX_BITS,
        counts,
    )
