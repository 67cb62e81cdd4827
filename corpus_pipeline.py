"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. All but the last return the documents table
schema, with `n_chars` recomputed where the text changed; extra columns are dropped. Null text is treated as non-toxic,
deduplicated as an empty string, left null by the editing stages, and packed as a single end token. Nulls in other
columns pass through. Duplicate rows are removed in the second stage. Empty input gives empty output at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when, xxhash64

from shoptrail.folders import create_scratch_folder
from shoptrail.llm.decontamination import decontaminate
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.personal_data import mask_personal_data
from shoptrail.llm.queries import PACKING_END_ID, personal_data_tagger, severity_model
from shoptrail.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from shoptrail.llm.toxicity import grade_toxicity
from shoptrail.reuse import write_and_read


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using a model trained on the labelled corpus in `sf_dir`."""
    scored_df = grade_toxicity(
        docs.select(DOCUMENT_COLUMNS), severity_model(spark, sf_dir)
    )
    return scored_df.filter(~col("toxic")).select(DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark in `sf_dir`, and drop documents that are mostly contaminated."""
    return _apply_text_edit(
        docs,
        lambda df: decontaminate(df, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII by replacing each match with its entity type."""
    return _apply_text_edit(
        docs, lambda df: mask_personal_data(df, personal_data_tagger(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and their checksum."""
    return pack_documents(docs, PACKING_END_ID).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each),
    ("decontamination", cut_benchmark_passages),
    ("pii", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written under `output` and read by the next stage."""
    output_dir = output or create_scratch_folder(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _apply_text_edit(
    docs: DataFrame, edit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    edited_df = edit_fn(
        docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("hash_before"))
    )
    n_chars = when(xxhash64("text") == col("hash_before"), col("n_chars")).otherwise(
        length("text")
    )
    return edited_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)
