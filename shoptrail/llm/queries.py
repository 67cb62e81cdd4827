"""Job entry points, `(spark, data_dir) -> DataFrame`, that run each corpus operator over its full input table.

Jobs with large outputs return checksums instead, so that runs can be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shoptrail.folders import create_scratch_folder
from shoptrail.llm.capture_index import merge_capture_index
from shoptrail.llm.crf import LinearChainCRF
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.inner_products import quantize, top_inner_products
from shoptrail.llm.language_model import score_documents
from shoptrail.llm.near_duplicates import cluster_near_duplicates
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    fit_tagger,
    sample_weakly_labelled_lines,
)
from shoptrail.llm.personal_data_examples import labelled_examples
from shoptrail.llm.secret_scan import BASE_RULES, scan_secrets
from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.toxicity import SeverityModel, fit_severity_model, grade_toxicity
from shoptrail.llm.warc import read_archives, write_archives

PACKING_END_ID = 1
TOKEN_FILE_END_ID = 0


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and similarity of at least 0.8."""
    return cluster_near_duplicates(_read_document_texts(spark, data_dir))


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets and verdicts, using `source` as the owner and `lang` as the repository."""
    scanned_df = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), col("lang"), col("source")
    )
    kinds = [rule.kind for rule in BASE_RULES]
    secrets = col("secrets")
    return scanned_df.select(
        "doc_id",
        *_span_report_columns(
            secrets, F.filter(secrets, lambda span: span["kind"].isin(kinds)), kinds
        ),
        _count_occurrences(secrets["verdict"], "live").alias("n_live"),
        _count_occurrences(secrets["verdict"], "example").alias("n_example"),
        array_join(secrets["verdict"], ",").alias("verdicts"),
    )


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with a checksum of its token ids."""
    return _with_checksum(
        pack_documents(_read_document_texts(spark, data_dir), PACKING_END_ID)
    )


def web_archive_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawled_at: str = "2024-03-11T00:00:00Z",
) -> DataFrame:
    """Archive all pages as one crawl, read the archives back, and index their records by URL and timestamp."""
    output_dir = output or create_scratch_folder(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        output_dir,
        lit(crawled_at).cast("timestamp"),
    )
    index_df = merge_capture_index(
        read_archives(spark, output_dir, with_payloads=False)
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_df.select(
        *record_columns, "url_key", "timestamp", "index_part", "index_line"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on 90% of the corpus."""
    return score_documents(
        _read_document_texts(spark, data_dir),
        crc32(col("doc_id").cast("string")) % 10 == 0,
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    return grade_toxicity(
        _read_document_texts(spark, data_dir), severity_model(spark, data_dir)
    ).drop("text")


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit the toxicity model on a corpus. Grade 0 is non-toxic; the toxic label is split into grades 1 to 3."""
    grades_df = read_corpus_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    return fit_severity_model(
        _read_document_texts(spark, data_dir), grades_df, top_grade_tiers=3
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams or by full matches of shorter items."""
    return find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id, words, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
), windows AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items) WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT id::VARCHAR)) AS ids
    FROM (SELECT row_no, id, unnest(range(place, place + width)) AS word_no FROM windows JOIN item_windows USING (run))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""


def flat_token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to flat token files, read them back, and report each document's offset and checksum."""
    output_dir = output or create_scratch_folder(spark, "token-files")
    write_token_files(
        _read_document_texts(spark, data_dir), output_dir, TOKEN_FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, output_dir))


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, after flooring to multiples of 1/64."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, 20
    )


INNER_PRODUCT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    docs_df = _read_document_texts(spark, data_dir)
    spans = col("personal_data")
    report_columns = _span_report_columns(
        spans, F.filter(spans, lambda span: span["by_pattern"]), BASE_KINDS
    )
    return find_personal_data(docs_df, personal_data_tagger(docs_df)).select(
        "doc_id", *report_columns
    )


def personal_data_tagger(docs_df: DataFrame) -> LinearChainCRF:
    """Train the PII tagger on the hand-labelled examples and a small sample of weakly labelled corpus lines."""
    return fit_tagger([*labelled_examples(), *sample_weakly_labelled_lines(docs_df)])


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = [
        _count_occurrences(base_spans["kind"], kind).alias(f"n_{kind}")
        for kind in kinds
    ]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")
