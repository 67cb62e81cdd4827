"""Test the built-in jobs and the pipeline on a corpus seeded with known cases. Insults and addresses are synthetic."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.tables import DOCUMENT_COLUMNS, SCHEMAS, read_corpus_table
from shoptrail.sources.tables import table_path
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    token_ids,
    with_conflicting_columns,
)

PASSAGE = generate_text(500, 20)
PLANTED_DOCUMENTS = {
    **{
        doc_id: generate_text(doc_id, 60) + " you varlet" * (doc_id % 4 == 0)
        for doc_id in range(120)
    },
    200: generate_text(1, 60),
    201: f"{generate_text(2, 60)} more",
    202: f"{generate_text(202, 40)} {PASSAGE} end",
    203: PASSAGE,
    204: f"{generate_text(204, 40)} ada@example.org",
    205: "é token=0123456789abcdef01234567",
}


def write_corpus(spark, data_dir, **tables):
    for name in SCHEMAS:
        table(spark, tables.get(name, []), name).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    documents = [
        (doc_id, text, "en", "src", len(text))
        for doc_id, text in PLANTED_DOCUMENTS.items()
    ]
    documents += [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_TEXTS]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(100)]
    data_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        spark, data_dir, documents=documents, labels=labels, benchmark=[(1, PASSAGE)]
    )


def test_each_stage_changes_only_expected_documents(spark, planted, tmp_path):
    packed = corpus_pipeline.run(spark, planted, str(tmp_path))
    stages = [read_corpus_table(spark, planted, "documents")]
    stages += [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == stages[0].dtypes for stage in stages)
    affected_ids = [
        sorted(row.doc_id for row in before.exceptAll(after).collect())
        for before, after in zip(stages, stages[1:])
    ]
    assert affected_ids == [
        list(range(0, 120, 4)),
        [200, 201, 902, 907],
        [202, 203],
        [204],
    ]
    edited = {
        202: f"{generate_text(202, 40)} … end",
        204: f"{generate_text(204, 40)} [EMAIL]",
    }
    assert_rows_equal(
        stages[-1].exceptAll(stages[0]),
        [(i, text, "en", "src", len(text)) for i, text in edited.items()],
    )
    token_counts = [
        (row.doc_id, len(token_ids(row.text, 1))) for row in stages[-1].collect()
    ]
    assert_rows_equal(
        packed.filter("start = 0").select("doc_id", "doc_tokens"), token_counts
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_drop_extra_columns(spark, planted, stage):
    rows = [(1, "a clean text", "en", None, 3), (2, None, None, "src", None)]
    actual = stage(
        spark, with_conflicting_columns(table(spark, rows, "documents")), planted
    )
    assert actual.columns == DOCUMENT_COLUMNS
    assert_rows_equal(actual, rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()


def test_reports_include_span_digests_and_token_checksums(spark, planted):
    def with_digest(spans):
        return hashlib.sha256(spans.encode()).hexdigest(), spans

    secrets = queries.secret_ownership(spark, planted).filter("doc_id IN (205, 901)")
    expected_row = (
        205,
        1,
        0,
        1,
        *with_digest("assign:2:32,hex:8:32"),
        0,
        0,
        "placeholder,placeholder",
    )
    assert_rows_equal(
        secrets, [expected_row, (901, 0, 0, 0, *with_digest(""), 0, 0, "")]
    )
    end = len(PLANTED_DOCUMENTS[204])
    pii_report = queries.personal_data_spans(spark, planted).filter("doc_id = 204")
    assert_rows_equal(
        pii_report, [(204, 1, 0, 0, 0, *with_digest(f"email:{end - 15}:{end}"))]
    )
    checksum = zlib.crc32(np.array(token_ids(PLANTED_DOCUMENTS[3], 0), "<u4").tobytes())
    assert (
        queries.flat_token_files(spark, planted).filter("doc_id = 3").first().ids_crc32
        == checksum
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.inner_product_neighbours, queries.INNER_PRODUCT_NEIGHBOURS_SQL),
    ],
    ids=["overlap", "neighbours"],
)
def test_job_matches_reference_sql(spark, medium_shop, job, statement):
    ctes = ", ".join(
        f"{name} AS (FROM read_parquet('{table_path(medium_shop, name)}'))"
        for name in SCHEMAS
    )
    assert_matches_sql(
        job(spark, medium_shop), medium_shop, f"WITH {ctes} SELECT * FROM ({statement})"
    )
