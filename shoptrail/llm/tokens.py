"""Batch tokenization using the `tokenizers` library, with a cache to avoid re-encoding frequent words."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from shoptrail.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    pack_prefix_bytes,
    mix64,
    ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLOT_BITS = 21
_POOL_IDS = 1 << 23
_KEY_BYTES = 23
# Limit the call size because `tokenizers` uses about 1 KB of memory per token.
_WORDS_PER_CALL = 256
_PUNCTUATION = b".,;:!?"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_BLANK_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_STARTS_VISIBLE = bytes(
    byte > 32 and byte not in _WIDE_BLANK_LEADS for byte in range(256)
)
_IS_LETTER = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(byte in _PUNCTUATION for byte in range(256))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON definition. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Byte-level BPE never merges across the start of a word or between a word and its trailing punctuation. Texts are
    split at those boundaries, and each chunk's token ids are cached in a fixed-size hash table keyed by its bytes.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Each task has one core, so extra threads would only add per-thread heap overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")
        self._chunkable = _is_plain_byte_level(json.loads(definition))
        # Each slot holds a 24-byte key followed by the chunk's pool offset and token count.
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self._pool = np.empty(_POOL_IDS, self.id_type)
        self._used = 0

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts`, with `end_id` after each text, and the per-text offsets."""
        if self._chunkable:
            token_ids, offsets = self._encode_by_chunks(*flatten_bytes(texts))
        else:
            id_lists = [
                e.ids
                for e in self._tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
            token_ids = np.fromiter(chain(*id_lists), self.id_type)
            offsets = lengths_to_offsets(np.array([len(ids) for ids in id_lists]))
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_by_chunks(
        self, data: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._used + len(data) > len(self._pool):
            self._slots[:] = 0
            self._pool, self._used = (
                np.empty(max(_POOL_IDS, len(data)), self.id_type),
                0,
            )
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        keys = _chunk_keys(data, chunk_offsets)
        slots = (
            mix64((keys[0] * GOLDEN_RATIO_64 + keys[1]) * GOLDEN_RATIO_64 + keys[2])
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        pool_refs = entries[:, 3].astype(np.int64)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[0])
            | (entries[:, 1] != keys[1])
            | (entries[:, 2] != keys[2])
        )
        if len(misses):
            missed_chunks = (
                to_binary_array(data, chunk_offsets).take(misses).dictionary_encode()
            )
            pool_refs[misses] = self._add_to_pool(missed_chunks.dictionary)[
                missed_chunks.indices.to_numpy()
            ]
            cacheable = misses[
                chunk_offsets[misses + 1] - chunk_offsets[misses] <= _KEY_BYTES
            ]
            cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
            self._slots[slots[cacheable]] = np.column_stack(
                [*keys[:, cacheable], pool_refs[cacheable].view(np.uint64)]
            )
        counts = pool_refs & 0xFFFFFFFF
        return (
            self._pool[ranges(pool_refs >> 32, counts)],
            lengths_to_offsets(counts)[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _add_to_pool(self, chunks: pa.Array) -> np.ndarray:
        words = chunks.cast(pa.large_string())
        encode = self._tokenizer.encode_batch_fast
        batches = (
            [words.slice(start, _WORDS_PER_CALL).to_pylist()]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encodings = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0]
            for batch in batches
        )
        token_ids = np.concatenate(
            [np.array(encoding.ids, self.id_type) for encoding in encodings]
        )
        offsets = self._used + np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), flatten_bytes(chunks)[1]
        )
        self._pool[self._used : offsets[-1]] = token_ids
        self._used = int(offsets[-1])
        return offsets[:-1] << 32 | np.diff(offsets)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    non_delimiters = set(map(chr, range(33, 127))) - set(_PUNCTUATION.decode())
    return (
        [pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and not (
            definition["normalizer"]
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and all(
            set(t["content"]) <= non_delimiters and not (t["lstrip"] or t["rstrip"])
            for t in definition["added_tokens"]
        )
    )


def _find_chunk_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets, splitting before a word's leading space or newline and before its trailing punctuation."""
    codes = np.frombuffer(data, np.uint8)
    is_visible, is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_STARTS_VISIBLE, _IS_LETTER, _IS_PUNCTUATION)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (
        ((codes[:-1] == ord(" ")) | (codes[:-1] == ord("\n")))
        & is_visible[1:]
        & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    return np.flatnonzero(is_boundary)


def _chunk_keys(data: bytes, chunk_offsets: np.ndarray) -> np.ndarray:
    """Pack each chunk's first 23 bytes and its length into a cache key of three integers.

    Longer chunks get a sentinel length that never matches a cached entry.
    """
    starts = chunk_offsets[:-1]
    lengths = np.diff(chunk_offsets)
    keys = np.zeros((3, len(starts)), np.uint64)
    keys[0] = pack_prefix_bytes(data, starts, lengths)
    for block in (1, 2):
        chunk_indices = np.flatnonzero(lengths > 8 * block)
        remaining_bytes = np.minimum(lengths[chunk_indices], _KEY_BYTES) - 8 * block
        keys[block, chunk_indices] = pack_prefix_bytes(
            data, starts[chunk_indices] + 8 * block, remaining_bytes
        )
    keys[2] |= np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << np.uint64(56)
    return keys
