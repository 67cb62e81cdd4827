"""Approximate aggregations using mergeable sketches whose size is independent of the data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    stack,
    when,
    xxhash64,
)

from shoptrail.functions.times import format_time
from shoptrail.operators.products import product_clicks
from shoptrail.operators.sessions import visit_length
from shoptrail.operators.skew import lookup_join

# 2**14 registers give a standard error of 0.8%, so a 5% error corresponds to six standard deviations.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error of at most 0.02% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into an HLL sketch. Values are hashed first because the sketch skips ''."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _HLL_BITS)


def daily_visitors(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count actions and estimate distinct users and sessions per date and area (null for unknown cities)."""
    return (
        lookup_join(actions, cities.select("city_id", "area"), "city_id", "left")
        .groupBy("action_date", "area")
        .agg(
            count("*").alias("action_count"),
            hll_sketch_estimate(distinct_sketch("user_id")).alias("user_estimate"),
            hll_sketch_estimate(distinct_sketch("session_id")).alias(
                "session_estimate"
            ),
        )
    )


def session_quantiles(
    summaries: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of session duration and depth, with one row per start day and metric."""
    metrics = stack(
        lit(2), lit("visit_length"), visit_length(), lit("step_length"), "step_length"
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        summaries.select(
            format_time(col("start_second"), "day").alias("start_day"),
            metrics.alias("metric", "value"),
        )
        .groupBy("start_day", "metric")
        .agg(count("*").alias("session_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}": col("quantiles")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def heavy_hitter_products(actions: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the products whose estimated click count is at least `min_share` of all product clicks.

    Each partition is aggregated into a frequent-items sketch, and the sketches are merged in two stages.
    """
    partial_sketches = (
        product_clicks(actions)
        .select("product_id", (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("product_id"), lit(_MAX_TRACKED_ITEMS)
            ).alias("summary"),
            count("*").alias("clicks"),
        )
    )
    # Group by a constant because an ungrouped merge fails on empty partitions.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function(
            "approx_top_k_combine", col("summary"), lit(_MAX_TRACKED_ITEMS)
        ).alias("summary"),
        F.sum("clicks").alias("total_clicks"),
    )
    top_products = call_function(
        "approx_top_k_estimate", col("summary"), lit(_MAX_TRACKED_ITEMS)
    )
    return merged.select(
        inline(top_products).alias("product_id", "click_estimate"), "total_clicks"
    ).filter(col("click_estimate") >= min_share * col("total_clicks"))


def daily_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Compute the exact click count and an HLL sketch of user ids (`users`) per ad and day."""
    return clicks.groupBy("ads_id", "click_day").agg(
        count("*").alias("click_count"), distinct_sketch("user_id").alias("users")
    )


def ad_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct users per ad from `daily_reach_sketches`, daily and over the trailing `window_days` calendar days."""
    is_current_day = col("days_later") == 0
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(
            "ads_id",
            date_add(col("click_day").cast("date"), "days_later")
            .cast("string")
            .alias("day"),
        )
        .agg(
            F.max(when(is_current_day, col("click_count"))).alias("click_count"),
            F.max(when(is_current_day, hll_sketch_estimate("users"))).alias(
                "daily_reach"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_reach"),
        )
        .filter(col("click_count").isNotNull())
        .withColumnRenamed("day", "click_day")
    )
