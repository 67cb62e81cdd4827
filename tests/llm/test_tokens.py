"""Test that encoding, flat token files and sequence packing reproduce the reference tokenizer's output exactly."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from shoptrail.llm import tokens
from shoptrail.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from shoptrail.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    generate_text,
    table,
    token_ids,
    with_conflicting_columns,
)

DOCUMENTS = [
    *((doc_id, generate_text(doc_id, 7 * doc_id)) for doc_id in range(60)),
    *EDGE_CASE_TEXTS,
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1f",
    "\x85",
    " ",
    " ",
    "a",
    "Word",
    "é",
    "'s",
    "'",
    ".",
    ",",
    "7",
    "\x00",
]
TOKENIZER_DEFINITION = Path(
    os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER
).read_text(encoding="utf-8")


def encode_texts(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), 0)
    return [tuple(ids[start:end].tolist()) for start, end in pairwise(bounds)]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "q" * 22])
            | st.text(max_size=2)
        ).map("".join)
    )
)
def test_cached_chunk_encoding_matches_full_text_encoding(texts):
    assert encode_texts(tokens.encoder_for(TOKENIZER_DEFINITION), texts) == [
        token_ids(text, 0) for text in texts
    ]


def test_encoder_is_correct_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokens, "_POOL_IDS", 1_000)
    encoder = tokens.Encoder(TOKENIZER_DEFINITION)
    for text in (generate_text(seed, 10 * seed) for seed in range(30)):
        assert encode_texts(encoder, [text]) == [token_ids(text, 0)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    texts = ["Two  Words, it's.", ""]
    tokenizer = tokens.Tokenizer.from_str(definition)
    expected = [
        (*tokenizer.encode(text, add_special_tokens=False).ids, 0) for text in texts
    ]
    assert encode_texts(tokens.Encoder(definition), texts) == expected


def test_token_files_contain_all_documents_in_id_order(strained, tmp_path):
    docs = with_conflicting_columns(table(strained, DOCUMENTS))
    shards = (
        write_token_files(docs, str(tmp_path), 0, shard_tokens=2_000)
        .orderBy("base")
        .collect()
    )
    rows = read_token_files(strained, str(tmp_path)).orderBy("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, token_ids(text, 0)) for doc_id, text in DOCUMENTS
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in DOCUMENTS if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    flat_ids = np.concatenate(
        [np.memmap(tmp_path / f"{shard.name}.bin", "<u2", "r") for shard in shards]
    )
    offsets = [
        shard.base + np.memmap(tmp_path / f"{shard.name}.idx", "<u8", "r")[:-1]
        for shard in shards
    ]
    assert flat_ids.tolist() == [token for _, ids in actual for token in ids]
    assert np.concatenate(offsets).tolist() == [row.start for row in rows]


def test_token_files_ignore_orphaned_shards_and_reject_overwrite(spark, tmp_path):
    (tmp_path / "tokens-00000-000-lost.bin").write_bytes(b"left by a lost task")
    assert write_token_files(table(spark, []), str(tmp_path), 0).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(table(spark, [(1, "a")]), str(tmp_path), 0)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_segments_fill_sequences_and_reconstruct_documents(strained):
    packed = pack_documents(
        with_conflicting_columns(table(strained, DOCUMENTS)), 1, sequence_length=256
    )
    token_stream, documents = [], []
    for segment in packed.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.sequence_id, segment.offset) == divmod(len(token_stream), 256)
        assert (segment.doc_id, segment.start, segment.length) == (
            documents[-1][0],
            len(documents[-1][2]),
            len(ids),
        )
        assert 0 < segment.length <= 256 - segment.offset
        token_stream += ids
        documents[-1][2].extend(ids)
    expected = Counter(
        (doc_id, len(token_ids(text, 1)), token_ids(text, 1))
        for doc_id, text in DOCUMENTS
    )
    assert (
        Counter((doc_id, count, tuple(ids)) for doc_id, count, ids in documents)
        == expected
    )

    sequences = (
        assemble_sequences(packed, 9, sequence_length=256)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        token for sequence in sequences for token in sequence.ids
    ] == token_stream + [9] * (-len(token_stream) % 256)


def test_packing_groups_documents_by_topic(spark):
    topics = [WORDS[start : start + 6] for start in range(0, 1_600, 400)]
    docs = table(
        spark,
        [
            (doc_id, generate_text(doc_id, 300, topics[doc_id % 4]))
            for doc_id in range(200)
        ],
    )
    ordered_docs = (
        pack_documents(docs, 1)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert (
        np.mean(
            [
                prev.doc_id % 4 == curr.doc_id % 4
                for prev, curr in pairwise(ordered_docs)
            ]
        )
        > 0.9
    )


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(pack_documents(table(spark, []), 1), 0).isEmpty()
