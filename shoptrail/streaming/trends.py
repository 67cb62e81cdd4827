"""Per-minute ad-click counts and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    floor_to_multiple,
    format_time,
    floor_div,
)
from shoptrail.operators.ads import (
    first_window_end,
    in_window,
    last_hour_clicks,
    last_hour_trend,
    count_clicks_per_slide,
)
from shoptrail.operators.clicks import is_valid_click, parse_ad_clicks
from shoptrail.sinks.tables import KeyedTable, VersionedTable
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.streaming.job import StreamJob

ALLOWED_LATENESS_MS = 10 * MINUTE_MS


class LastHourJob(StreamJob):
    """Maintains each ad's clicks per minute over a one-hour sliding window on arrival time, as JSON.

    The state is one count per 20-second slide, ad and minute, for the slides still in the window. The window advances
    only when clicks arrive. No blacklist is applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.slides = VersionedTable(
            spark,
            f"{folder}/slides",
            "slide_end bigint, ads_id string, minute bigint, click_count bigint",
        )
        self.trends = VersionedTable(
            spark, f"{folder}/trends", "ads_id string, click_count bigint, trend string"
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        prev_slides = self.slides.read(before=version)
        slide_ends = (
            batch_df.filter(is_valid_click())
            .select(first_window_end().alias("slide_end"))
            .union(prev_slides.select("slide_end"))
        )
        window_end = lit(slide_ends.agg(F.max("slide_end")).first()[0]).cast("long")
        recent_clicks = parse_ad_clicks(
            batch_df.filter(in_window(first_window_end(), window_end))
        )
        slides = (
            count_clicks_per_slide(recent_clicks)
            .unionByName(prev_slides.filter(in_window(col("slide_end"), window_end)))
            .groupBy("slide_end", "ads_id", "minute")
            .agg(F.sum("click_count").alias("click_count"))
        )
        self.slides.replace(slides, version)
        self.trends.replace(
            last_hour_trend(last_hour_clicks(self.slides.read(), window_end)), version
        )

    def result(self) -> DataFrame:
        return self.trends.read()


class MinuteCountsJob(StreamJob):
    """Counts clicks per ad and event-time minute, quarantining those whose event and arrival times are too far apart.

    A minute is final once arrival time is `allowed_lateness_ms` past it. Lateness is evaluated per click rather than
    against a watermark, so no data is dropped from a lagging shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness_ms: int = ALLOWED_LATENESS_MS,
    ):
        super().__init__(spark, folder)
        self.timely_ms = allowed_lateness_ms
        key_schema = "minute bigint, ads_id string"
        self.minutes = KeyedTable(
            spark, f"{folder}/minutes", key_schema, "click_count bigint", by_period=True
        )
        self.untimely = VersionedTable(spark, f"{folder}/untimely", SCHEMAS["ads_log"])

    def process(self, batch_df: DataFrame, version: int) -> None:
        clicks = parse_ad_clicks(batch_df)
        is_on_time = (
            F.abs(unix_micros("arrived_at") - col("ts") * 1_000)
            <= self.timely_ms * 1_000
        )
        deltas = clicks.filter(is_on_time).withColumns(
            {"minute": floor_to_multiple(col("ts"), MINUTE_MS), "click_count": lit(1)}
        )
        run_concurrently(
            self.spark,
            lambda: self.minutes.add(deltas, version),
            lambda: self.untimely.append(clicks.filter(~is_on_time), version),
        )

    def result(self) -> DataFrame:
        minute_label = format_time(floor_div(col("minute"), SECOND_MS), "minute")
        return self.minutes.read().select(
            "ads_id", minute_label.alias("click_minute"), "click_count"
        )
