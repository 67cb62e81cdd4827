"""Streaming readers. Ad-click records use the `ads_log` schema regardless of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.folders import is_file
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.tables import table_path

_MAX_BYTES_PER_TRIGGER = 256 * 2**30


def stream_files(
    spark: SparkSession, path: str, name: str, **options: str | int
) -> DataFrame:
    """Stream a Parquet file, or a folder of incoming files, with the schema of table `name`.

    `options` are passed to Spark's file source. If none are given, a backlog is split into size-limited micro-batches
    so that a failure does not require reprocessing all of it.
    """
    options = options or {"maxBytesPerTrigger": _MAX_BYTES_PER_TRIGGER}
    if is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder or '.'}/{{{file_name}}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Stream an input table from `data_dir`."""
    return stream_files(spark, table_path(data_dir, name), name, **options)


def kafka_options(servers: str, topic: str, group: str | None = None) -> dict[str, str]:
    """Build source options that subscribe to `topic` at its latest offsets, or at checkpointed offsets if any."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    return options | ({"kafka.group.id": group} if group else {})


def parse_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ad-click records."""
    return messages.select(
        col("partition").cast("long").alias("log_shard"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("log_line"),
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    group: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream ad-click records from Kafka. Requires Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **kafka_options(servers, topic, group) | options
    )
    return parse_kafka_records(reader.load())


def read_click_stream(
    spark: SparkSession, topic: str, kafka_servers: str | None = None
) -> DataFrame:
    """Stream ad-click records from a Kafka `topic` or, without `kafka_servers`, from the file or folder `topic`."""
    return (
        stream_kafka(spark, kafka_servers, topic)
        if kafka_servers
        else stream_files(spark, topic, "ads_log")
    )
