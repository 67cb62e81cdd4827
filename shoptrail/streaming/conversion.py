"""Conversion attribution: matching ad clicks to orders from the action stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, stack, when

from shoptrail.concurrency import run_concurrently
from shoptrail.functions.times import MINUTE_MS, SECOND_MS, epoch_ms_to_date, floor_div
from shoptrail.operators.ads import placed_orders
from shoptrail.operators.clicks import parse_ad_clicks
from shoptrail.operators.skew import lookup_join
from shoptrail.reuse import cached
from shoptrail.sinks.tables import KeyedTable
from shoptrail.streaming.job import StreamJob

ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS


def clicks_and_orders(records: DataFrame, actions: DataFrame) -> DataFrame:
    """Union ad clicks and orders into the input of `ConversionJob`: `user_id`, `ts` and `ads_id` (null for orders)."""
    orders = placed_orders(actions).select(
        "user_id", (col("second") * SECOND_MS).alias("ts")
    )
    return (
        parse_ad_clicks(records)
        .select("user_id", "ts", "ads_id")
        .unionByName(orders, allowMissingColumns=True)
    )


class ConversionJob(StreamJob):
    """Counts clicks and conversions per day and ad. A click converts if its user then orders within `within_ms`.

    Either side may be arbitrarily late, which rules out a stream-stream join with watermarks; that join would also
    pair every click of a high-volume user with every order. Instead, events are bucketed into intervals of
    `within_ms`. A click has converted if the last order in its bucket is at or after it, or the first order in the
    next bucket is within the attribution window, so only two order timestamps are stored per user and bucket.
    Unconverted clicks stay pending so that orders arriving later can match them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_ms: int = ATTRIBUTION_WINDOW_MS
    ):
        super().__init__(spark, folder)
        self.within_ms = within_ms
        key_schema = "span bigint, user_id string"
        make_table = partial(KeyedTable, spark, by_period=True)
        self.orders = make_table(
            f"{folder}/orders", key_schema, "first_order bigint, last_order bigint"
        )
        self.waiting = make_table(
            f"{folder}/waiting",
            f"{key_schema}, ts bigint, ads_id string",
            "clicks bigint",
        )
        self.counts = make_table(
            f"{folder}/counts",
            "click_day string, ads_id string",
            "click_count bigint, converted_count bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("span", floor_div(col("ts"), self.within_ms))

    def process(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            is_order = col("ads_id").isNull()
            order_times = batch_df.filter(is_order).withColumns(
                {"first_order": col("ts"), "last_order": col("ts")}
            )
            agg_exprs = [
                F.min("first_order").alias("first_order"),
                F.max("last_order").alias("last_order"),
            ]
            self.orders.merge(order_times, version, agg_exprs)

            new_clicks = batch_df.filter(~is_order).withColumns(
                {"clicks": lit(1), "click_count": lit(1)}
            )
            # Also reload buckets with new clicks, so that a duplicate of a pending click adds to its stored count.
            affected_keys = _with_adjacent_bucket(
                self.orders.changes(version), -1
            ).union(new_clicks.select("span", "user_id"))
            pending = self.waiting.read(before=version, matching=affected_keys)
            with cached(
                self._match_orders(
                    new_clicks.unionByName(pending, allowMissingColumns=True)
                )
            ) as matched:
                pending_updates = matched.withColumn(
                    "clicks", when(col("converted_count") == 0, col("clicks"))
                )
                count_deltas = matched.withColumn(
                    "click_day", epoch_ms_to_date(col("ts")).cast("string")
                )
                run_concurrently(
                    self.spark,
                    lambda: self.waiting.upsert(pending_updates, version),
                    lambda: self.counts.add(count_deltas, version),
                )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _match_orders(self, clicks: DataFrame) -> DataFrame:
        bucket = col("span")
        stack_expr = stack(
            lit(2),
            bucket,
            "last_order",
            lit(None),
            bucket - 1,
            lit(None),
            "first_order",
        )
        order_bounds = (
            self.orders.read(matching=_with_adjacent_bucket(clicks, 1))
            .select("user_id", stack_expr.alias("span", "last_order", "next_order"))
            .groupBy("span", "user_id")
            .agg(
                F.max("last_order").alias("last_order"),
                F.min("next_order").alias("next_order"),
            )
        )
        is_converted = (col("last_order") >= col("ts")) | (
            col("next_order") <= col("ts") + self.within_ms
        )
        return (
            lookup_join(clicks, order_bounds, ["span", "user_id"], "left")
            .groupBy(self.waiting.key)
            .agg(
                F.sum("clicks").alias("clicks"),
                F.sum("click_count").alias("click_count"),
                F.sum(when(is_converted, col("clicks")).otherwise(0)).alias(
                    "converted_count"
                ),
            )
        )


def _with_adjacent_bucket(df: DataFrame, offset: int) -> DataFrame:
    """Return two (`span`, `user_id`) keys per row: one for its own bucket and one for the bucket `offset` away."""
    return df.select(
        explode(array("span", col("span") + offset)).alias("span"), "user_id"
    )
