"""Ingestion of raw ad-click records into typed click tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.concurrency import run_concurrently
from shoptrail.operators.clicks import CLICK_FIELDS, parse_ad_clicks, rejected_lines
from shoptrail.sinks.tables import VersionedTable
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.streaming.job import StreamJob, append_updates

_TEXT_FIELDS = "area string, city string, user_id string, ads_id string"


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table for rejected records, with the rejection reason in `status`."""
    return VersionedTable(spark, path, f"{SCHEMAS['ads_log']}, status string")


class IngestJob(StreamJob):
    """Stores every record exactly once: as a typed click, or in quarantine with its raw text and rejection reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejects = quarantine_table(spark, f"{folder}/rejects")
        self.clicks = VersionedTable(
            spark,
            f"{folder}/clicks",
            f"ts bigint, click_day string, {_TEXT_FIELDS}, log_shard bigint, log_offset bigint, arrived_at timestamp",
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.clicks.append(parse_ad_clicks(batch_df), version),
            lambda: self.rejects.append(rejected_lines(batch_df), version),
        )

    def result(self) -> DataFrame:
        """Return every record with its `status`. The click fields are null unless the status is `ok`."""
        rejects = self.rejects.read().select("log_shard", "log_offset", "status")
        clicks = self.clicks.read().drop("arrived_at").withColumn("status", lit("ok"))
        return rejects.unionByName(clicks, allowMissingColumns=True)


class DeduplicationJob(StreamJob):
    """Appends each distinct click once, no matter how late its duplicates arrive.

    Clicks stream through Spark's state store row by row, so no task buffers its partition of a micro-batch, as it
    would for an aggregation. Each Arrow batch is deduplicated before the shuffle, so a burst of duplicates does not
    cause skew.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clicks = VersionedTable(
            spark, f"{folder}/clicks", f"ts bigint, {_TEXT_FIELDS}", sort=False
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(
                    batch.schema.names, use_threads=False
                ).aggregate([]).to_batches()

        clicks = parse_ad_clicks(stream).select(*CLICK_FIELDS)
        return clicks.mapInArrow(deduplicate_batches, clicks.schema).dropDuplicates()

    def process(self, batch_df: DataFrame, version: int) -> None:
        append_updates(self.clicks, batch_df, version)

    def result(self) -> DataFrame:
        return self.clicks.read()
