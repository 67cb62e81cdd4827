"""Publish ad clicks in the wire format, for replay into the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shoptrail.folders import list_names
from shoptrail.operators.clicks import encode_clicks
from shoptrail.sources.schemas import SCHEMAS

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def publish_clicks(
    clicks: DataFrame, topic: str, kafka_servers: str | None = None
) -> None:
    """Append one UTF-8 message per click to a Kafka `topic` or, without `kafka_servers`, to the folder `topic`.

    The folder holds `ads_log` records, so any streaming job can read it. Each write task is a shard whose offsets
    continue after those of earlier writes. Messages keep their click's `arrived_at`; Kafka sets its own timestamp.
    """
    if kafka_servers is not None:
        writer = encode_clicks(clicks).write.format("kafka")
        writer.option("kafka.bootstrap.servers", kafka_servers).option(
            "topic", topic
        ).save()
        return
    spark, next_offset = clicks.sparkSession, 0
    if list_names(spark, topic):
        existing_df = spark.read.schema(SCHEMAS["ads_log"]).parquet(topic)
        next_offset = existing_df.agg(
            coalesce(F.max("log_offset") + 1, lit(0))
        ).first()[0]
    encode_clicks(clicks, "arrived_at").select(
        spark_partition_id().cast("long").alias("log_shard"),
        (monotonically_increasing_id() % 2**_ROW_BITS + next_offset).alias(
            "log_offset"
        ),
        "arrived_at",
        col("value").alias("log_line"),
    ).write.parquet(topic, "append")
