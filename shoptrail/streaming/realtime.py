"""End-to-end ad-click job: publishes the blacklist, counters, totals, top ads and trends to a serving store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.text import composite_key
from shoptrail.functions.times import SECOND_MS, epoch_seconds
from shoptrail.operators.fraud import DAILY_CLICK_THRESHOLD
from shoptrail.sinks import stores
from shoptrail.sinks.stores import Store, to_store_entries
from shoptrail.sinks.tables import KeyedTable, RunTable
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.streams import stream_files, stream_kafka
from shoptrail.streaming.bans import BlacklistLoader
from shoptrail.streaming.job import StatefulAggregationJob, StreamJob
from shoptrail.streaming.totals import AreaTopAdsJob
from shoptrail.streaming.trends import LastHourJob


class RealtimeJob(StatefulAggregationJob):
    """Runs `AreaTopAdsJob` and `LastHourJob` on one stream and publishes each micro-batch's changes to `store`.

    The store only mirrors the job's tables; if it is new or has missed batches, it receives a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: Store,
        listed: BlacklistLoader | None = None,
        limit: int = DAILY_CLICK_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.store = store
        self.places = AreaTopAdsJob(spark, folder, listed, limit)
        self.last_hour = LastHourJob(spark, folder)

    def branches(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self.places.branches(stream)

    def update(self, batch_df: DataFrame, aggregates: DataFrame, version: int) -> None:
        is_current = self.store.is_current(self.query_id(), version)
        run_concurrently(
            self.spark,
            lambda: self.places.update(batch_df, aggregates, version),
            lambda: self.last_hour.process(batch_df, version),
        )
        self.store.kv_upsert(
            self._changed_entries(version) if is_current else self.result(), version
        )

    def result(self) -> DataFrame:
        """Return a full snapshot of the entries the store should hold, for example to backfill a new store."""
        blacklist_job = self.places.guard
        return _build_store_entries(
            counters=_aggregate_by_field(
                blacklist_job.counters.read(), stores.COUNTER_FIELD
            ),
            totals=_aggregate_by_field(self.places.totals.read(), stores.TOTAL_FIELD),
            leaders=self.places.leaders.read(),
            trends=self.last_hour.trends.read(),
            bans=blacklist_job.result(),
        )

    def _changed_entries(self, version: int) -> DataFrame:
        blacklist_job = self.places.guard
        trends = self.last_hour.trends
        return _build_store_entries(
            counters=_aggregate_changed_fields(
                blacklist_job.counters, stores.COUNTER_FIELD, version
            ),
            totals=_aggregate_changed_fields(
                self.places.totals, stores.TOTAL_FIELD, version
            ),
            leaders=self.places.leaders.changes(version),
            trends=trends.read().join(
                trends.read(before=version).select("ads_id"), "ads_id", "full"
            ),
            bans=blacklist_job.newly_blocked(version),
        )


def _build_store_entries(
    counters: DataFrame,
    totals: DataFrame,
    leaders: DataFrame,
    trends: DataFrame,
    bans: DataFrame,
) -> DataFrame:
    top_ads_key = concat(lit(stores.TOP_ADS_KEY_PREFIX), "click_day")
    entries = [
        to_store_entries(
            counters, stores.COUNTERS_KEY, col("field"), col("click_count")
        ),
        to_store_entries(totals, stores.TOTALS_KEY, col("field"), col("click_count")),
        to_store_entries(leaders, top_ads_key, col("area"), col("top_ads")),
        to_store_entries(trends, stores.TRENDS_KEY, col("ads_id"), col("trend")),
        to_store_entries(bans, stores.BLACKLIST_KEY, col("user_id"), lit("")),
    ]
    return reduce(DataFrame.union, entries)


def _aggregate_by_field(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return click counts per store field. Only keys with a colon in a value can collide, so only those are summed."""
    with_field = counts.withColumn("field", composite_key(":", *key_cols))
    may_collide = concat(*key_cols).contains(":")
    aggregated = (
        with_field.filter(may_collide).groupBy("field").agg(F.sum("click_count"))
    )
    return (
        with_field.filter(~may_collide).select("field", "click_count").union(aggregated)
    )


def _aggregate_changed_fields(
    table: KeyedTable, key_cols: Sequence[str], version: int
) -> DataFrame:
    """Apply `_aggregate_by_field` to the fields changed in `version`, including any colliding unchanged keys."""
    changed = table.changes(version)
    may_collide = concat(*key_cols).contains(":")
    field = composite_key(":", *key_cols).alias("field")
    ambiguous = changed.filter(may_collide)
    if ambiguous.isEmpty():
        return changed.select(field, "click_count")
    collisions = (
        table.read(matching=ambiguous.select("click_day"))
        .filter(may_collide)
        .select("*", field)
        .join(ambiguous.select(field), "field", "left_semi")
        .join(ambiguous, table.key, "left_anti")
    )
    return _aggregate_by_field(
        changed.union(collisions.select(changed.columns)), key_cols
    )


def start_kafka_stream(
    job: StreamJob,
    topic: str,
    group: str,
    kafka_servers: str | None = None,
    checkpoint: str | None = None,
    joined_at: str | None = None,
) -> StreamingQuery:
    """Start `job` on the live topic, from the latest offsets on the first run and from the checkpoint afterwards.

    If `joined_at` (a UTC timestamp) is given, the first run starts from the latest offsets as of that time. Without
    `kafka_servers`, `topic` is a folder that receives files of `ads_log` records. The starting offsets, one row per
    shard, are then recorded for `group` in the job's folder.
    """
    spark = job.spark
    if kafka_servers is not None:
        options = (
            {"startingTimestamp": str(epoch_seconds(joined_at) * SECOND_MS)}
            if joined_at
            else {}
        )
        return job.start(
            stream_kafka(spark, kafka_servers, topic, group, **options), checkpoint
        )
    starting_offsets = RunTable(
        spark,
        f"{job.folder}/starting_offsets",
        "log_shard bigint, latest_offset bigint",
    )
    backlog = spark.read.schema(SCHEMAS["ads_log"]).parquet(topic)
    if joined_at:
        backlog = backlog.filter(
            col("arrived_at") < timestamp_seconds(lit(epoch_seconds(joined_at)))
        )
    starting_offsets.append(
        backlog.groupBy("log_shard").agg(F.max("log_offset").alias("latest_offset")),
        group,
    )
    records = stream_files(spark, topic, "ads_log").join(
        starting_offsets.read(group), "log_shard", "left"
    )
    is_new = col("latest_offset").isNull() | (col("log_offset") > col("latest_offset"))
    return job.start(records.filter(is_new).drop("latest_offset"), checkpoint)
