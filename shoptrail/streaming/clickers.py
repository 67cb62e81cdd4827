"""Ad-click user analytics: daily counters, audience demographics and click sessions. No blacklist is applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
    window,
)

from shoptrail.functions.counts import age_band
from shoptrail.functions.times import DAY_MS, MINUTE_MS, epoch_ms_to_date, floor_div
from shoptrail.operators.clicks import arrival_ms, parse_ad_clicks
from shoptrail.operators.fraud import COUNTER_KEY, user_ad_daily_clicks
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timelines import (
    deduplicate_with_counts,
    aggregate_gap_buckets,
    sessionize_by_gap,
)
from shoptrail.reuse import cached
from shoptrail.sinks.tables import KeyedTable, VersionedTable
from shoptrail.streaming.bans import counter_table
from shoptrail.streaming.ingest import quarantine_table
from shoptrail.streaming.job import StatefulAggregationJob, StreamJob, append_updates

RUN_GAP_MS = MINUTE_MS

_GAPS_PER_SLICE = 10


class DailyCountersJob(StreamJob):
    """Maintains click counts per day, user and ad in Spark's state store, writing only the updated counts.

    State never expires, so late clicks are always counted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counters = counter_table(spark, f"{folder}/counters")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return user_ad_daily_clicks(parse_ad_clicks(stream))

    def process(self, batch_df: DataFrame, version: int) -> None:
        append_updates(self.counters, batch_df, version)

    def result(self) -> DataFrame:
        return self.counters.read()


class ExpiringCountersJob(StatefulAggregationJob):
    """`DailyCountersJob` with bounded state: a watermark evicts days older than `forget_after`, such as `"3 days"`.

    Two kinds of clicks go to `quarantine` instead of being counted: those whose day has been evicted, and those
    timestamped more than a day after their arrival, which would advance the watermark past every open window.
    """

    def __init__(self, spark: SparkSession, folder: str, forget_after: str):
        super().__init__(spark, folder)
        self.forget_after = forget_after
        self.counters = counter_table(spark, f"{folder}/counters")
        self.quarantine = quarantine_table(spark, f"{folder}/quarantine")

    def branches(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        clicks = parse_ad_clicks(stream).withColumn(
            "ahead", col("ts") > arrival_ms() + DAY_MS
        )
        return clicks, (
            clicks.filter(~col("ahead"))
            .withColumn("clicked_at", timestamp_millis("ts"))
            .withWatermark("clicked_at", self.forget_after)
            .groupBy(window("clicked_at", "1 day"), "user_id", "ads_id")
            .agg(count("*").alias("click_count"))
            .withColumn(
                "click_day",
                epoch_ms_to_date(unix_millis("window.start")).cast("string"),
            )
            .drop("window")
        )

    def update(self, batch_df: DataFrame, aggregates: DataFrame, version: int) -> None:
        self.counters.upsert(aggregates, version)
        status = when(col("ahead"), "dated_ahead").when(
            col("click_count").isNull(), "day_closed"
        )
        classified = lookup_join(
            batch_df, aggregates, list(COUNTER_KEY), "left"
        ).withColumn("status", status)
        self.quarantine.append(classified.filter(col("status").isNotNull()), version)

    def result(self) -> DataFrame:
        return self.counters.read()


class AudienceJob(StreamJob):
    """Maintains click counts per ad, gender and age band.

    A click is counted once per matching user profile row, or as an unknown user if there is no match.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self.profiles = deduplicate_with_counts(
            users.select(
                col("user_id").cast("string"),
                "gender",
                age_band(col("age")).alias("age_band"),
            )
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/audience",
            "ads_id string, known_user boolean, gender string, age_band bigint",
            "click_count bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_ad_clicks(stream).select("user_id", "ads_id")

    def process(self, batch_df: DataFrame, version: int) -> None:
        enriched = lookup_join(batch_df, self.profiles, "user_id", "left").withColumns(
            {
                "known_user": col("copies").isNotNull(),
                "click_count": coalesce("copies", lit(1)),
            }
        )
        self.counts.add(enriched, version)

    def result(self) -> DataFrame:
        return self.counts.read()


class ClickSessionizationJob(StreamJob):
    """Groups each user's clicks into sessions, starting a new one after a gap longer than `gap_ms`.

    A micro-batch recomputes only the stored sessions that overlap or are within `gap_ms` of the time range of its
    clicks, so a late click can extend a session or merge two. Clicks and sessions are stored under every time slice
    they overlap, so only the slices around the batch's clicks are scanned.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = RUN_GAP_MS):
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        schema = (
            "span bigint, ads_id string, first bigint, last bigint, row_count bigint"
        )
        self.cells = VersionedTable(
            spark,
            f"{folder}/cells",
            f"slice bigint, user_id string, {schema}",
            by_period=True,
        )
        self.runs = KeyedTable(
            spark,
            f"{folder}/runs",
            "slice bigint, user_id string, start_ts bigint",
            "end_ts bigint, click_count bigint, ad_count bigint",
            by_period=True,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_ad_clicks(stream).select("user_id", "ts", "ads_id")

    def process(self, batch_df: DataFrame, version: int) -> None:
        first, last, start, end = (
            col(name) for name in ("first", "last", "start_ts", "end_ts")
        )
        buckets = aggregate_gap_buckets(
            batch_df, "user_id", "ts", "ads_id", self.gap_ms
        )
        self.cells.append(self._in_slices(buckets, first, last), version)
        new_buckets = self.cells.changes(version)
        join_keys = ["slice", "user_id"]
        batch_bounds = self._stretches(
            new_buckets, first - self.gap_ms, last + self.gap_ms
        )
        candidates = self.runs.read(
            before=version, matching=batch_bounds.select(join_keys)
        ).join(batch_bounds, join_keys)
        overlapping = candidates.filter((end >= col("low")) & (start <= col("high")))
        with cached(overlapping.select("user_id", start, end).distinct()) as affected:
            session_bounds = self._stretches(affected, start, end)
            old_buckets = (
                self.cells.read(
                    before=version, matching=session_bounds.select(join_keys)
                )
                .join(session_bounds, join_keys)
                .filter(first.between(col("low"), col("high")))
                .select(new_buckets.columns)
            )
            sessions = sessionize_by_gap(
                new_buckets.union(old_buckets), "user_id", "ads_id", self.gap_ms
            ).drop("run_no")
            updated, stale = (
                self._in_slices(df, start, end)
                for df in (sessions.toDF(*self.runs.columns[1:]), affected)
            )
            self.runs.upsert(updated, version, instead_of=stale)

    def result(self) -> DataFrame:
        return (
            self.runs.read()
            .filter(col("slice") == self._slice_of(col("start_ts")))
            .drop("slice")
        )

    def _slice_of(self, ts: Column) -> Column:
        return floor_div(ts, _GAPS_PER_SLICE * self.gap_ms)

    def _in_slices(self, df: DataFrame, low: Column, high: Column) -> DataFrame:
        return df.withColumn(
            "slice", explode(sequence(self._slice_of(low), self._slice_of(high)))
        )

    def _stretches(self, df: DataFrame, low: Column, high: Column) -> DataFrame:
        """Return the minimum `low` and maximum `high` per slice and user, over the rows that overlap the slice."""
        grouped = self._in_slices(df, low, high).groupBy("slice", "user_id")
        return grouped.agg(F.min(low).alias("low"), F.max(high).alias("high"))
