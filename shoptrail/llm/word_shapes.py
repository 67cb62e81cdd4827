"""Tokenization and word-shape features for tagging, based on the form of a token and its neighbours, not their text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from shoptrail.llm.arrays import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    NON_WHITESPACE,
    flatten_bytes,
    pack_prefix_bytes,
    find_token_boundaries,
)

N_FEATURES = 1 << 16

# The only words matched lexically: groups of cue words that appear in or next to personal data.
_CUES = (
    "mr mrs ms miss dr prof",
    "name named signed",
    "call phone tel mobile fax",
    "at",
    "dot",
    "com org net edu",
    "ssn security",
    "street avenue road lane drive",
    "card visa",
    "version order invoice",
)
_CUE_GROUPS = {
    word: group for group, words in enumerate(_CUES) for word in words.split()
}
_CUE_INDEX = pd.Index(
    [int.from_bytes(word.encode(), "little") for word in _CUE_GROUPS], np.uint64
)
_CUE_NUMBERS = np.array([*(group + 1 for group in _CUE_GROUPS.values()), 0], np.uint32)

_LOWER, _UPPER, _DIGIT = 1, 2, 4
_CHAR_CLASSES = bytes(
    (
        _LOWER
        if byte > 127 or chr(byte).islower()
        else _UPPER * chr(byte).isupper() + _DIGIT * chr(byte).isdigit()
    )
    for byte in range(256)
)
_DIGIT_COUNT_CLASSES = np.array(
    [0, 1, 2, 3, 4, 5, 5, 6, 6, 6, 7, 7, 7, 8, 8, 8, 8, 8, 8, 8, 9], np.uint32
)
_LETTER_COUNT_CLASSES = np.array([0, 1, 2], np.uint32)
# Each template combines the shapes at these offsets from a token into one feature.
_FEATURE_TEMPLATES = (
    (0,),
    (-1,),
    (1,),
    (-2, -1),
    (-1, 0),
    (0, 1),
    (1, 2),
    (-2, -1, 0),
    (0, 1, 2),
)
_CONTEXT_RADIUS = 2


@dataclass(frozen=True)
class Tokens:
    """The words and individual punctuation marks in a batch of texts, with one token sequence per line."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_bounds: np.ndarray

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert UTF-8 `byte_offsets` in `data` to code point offsets."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def tokenize(texts: pa.Array) -> Tokens:
    """Split `texts` into tokens and lines."""
    data, text_bounds = flatten_bytes(texts)
    is_non_whitespace, is_alphanumeric = (
        np.frombuffer(data.translate(table), bool)
        for table in (NON_WHITESPACE, ALPHANUMERIC)
    )
    starts, ends = find_token_boundaries(
        is_non_whitespace, is_alphanumeric, text_bounds
    )
    line_breaks = np.concatenate(
        [text_bounds, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))]
    )
    return Tokens(
        data, text_bounds, starts, ends, np.unique(np.searchsorted(starts, line_breaks))
    )


def shape_features(tokens: Tokens) -> np.ndarray:
    """Return hashed features with one row per template and one column per token. Lines are zero-padded at both ends."""
    line_lengths = np.diff(tokens.line_bounds)
    positions = np.arange(len(tokens.starts)) + _CONTEXT_RADIUS * np.repeat(
        np.arange(len(line_lengths)), line_lengths
    )
    width = len(positions) + _CONTEXT_RADIUS * len(line_lengths)
    padded_shapes = np.zeros(width + 2 * _CONTEXT_RADIUS, np.uint32)
    padded_shapes[positions + _CONTEXT_RADIUS] = _encode_shapes(tokens)
    features = np.empty((len(_FEATURE_TEMPLATES), len(positions)), np.uint16)
    multiplier = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))
    for template_index, offsets in enumerate(_FEATURE_TEMPLATES):
        hashes = np.full(width, template_index << 24, np.uint32)
        for offset in offsets:
            hashes = (
                hashes
                ^ hashes >> 15
                ^ padded_shapes[_CONTEXT_RADIUS + offset :][:width]
            ) * multiplier
        features[template_index] = (hashes >> 16)[positions]
    return features


def _encode_shapes(tokens: Tokens) -> np.ndarray:
    """Encode punctuation by byte value, and words by first character class, class mask, length bucket and any cue."""
    data = tokens.data
    starts = tokens.starts
    lengths = tokens.ends - tokens.starts
    classes = np.frombuffer(data.translate(_CHAR_CLASSES), np.uint8)
    first_class = classes[starts].astype(np.uint32)
    class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.uint32)
    length_bucket = np.where(
        class_mask == _DIGIT,
        _DIGIT_COUNT_CLASSES.take(lengths, mode="clip"),
        _LETTER_COUNT_CLASSES.take(lengths, mode="clip"),
    )
    cue_group = _CUE_NUMBERS[
        _CUE_INDEX.get_indexer(pack_prefix_bytes(data.lower(), starts, lengths))
    ] * (lengths <= 8)
    word_shapes = (
        first_class << 8 | class_mask << 11 | length_bucket << 14 | cue_group << 18
    )
    adjacent_to_previous = np.zeros(len(starts), np.uint32)
    adjacent_to_previous[1:] = starts[1:] == tokens.ends[:-1]
    adjacent_to_previous[tokens.line_bounds[:-1]] = 0
    return (
        np.where(first_class > 0, word_shapes, np.frombuffer(data, np.uint8)[starts])
        | adjacent_to_previous << 22
        | 1 << 23
    )
