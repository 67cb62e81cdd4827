"""Click-fraud detection rules for parsed ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, stack

from shoptrail.functions.counts import total
from shoptrail.functions.times import DAY_MS, MINUTE_MS, floor_to_multiple
from shoptrail.operators.skew import lookup_join
from shoptrail.reuse import materialize

DAILY_CLICK_THRESHOLD = 100
"""Maximum number of clicks allowed per user, ad and day."""

COUNTER_KEY = ("click_day", "user_id", "ads_id")


def user_ad_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Compute `click_count` per day, user and ad. Supports batch and streaming input."""
    return clicks.groupBy(*COUNTER_KEY).agg(count("*").alias("click_count"))


def detect_blacklist(
    daily_counts: DataFrame, threshold: int = DAILY_CLICK_THRESHOLD
) -> DataFrame:
    """Return users with a daily count above `threshold`, with their offence count, first offence day and peak count."""
    return (
        daily_counts.filter(col("click_count") > threshold)
        .groupBy("user_id")
        .agg(
            count("*").alias("offence_count"),
            F.min("click_day").alias("first_day"),
            F.max("click_count").alias("max_clicks"),
        )
    )


def detect_blacklist_inclusive(
    daily_counts: DataFrame, threshold: int = DAILY_CLICK_THRESHOLD
) -> DataFrame:
    """Apply `detect_blacklist`, also treating a count equal to `threshold` as an offence."""
    return detect_blacklist(daily_counts, threshold - 1)


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop clicks from users in `blacklist`."""
    return lookup_join(clicks, blacklist.select("user_id"), "user_id", "left_anti")


def restate_totals(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = DAILY_CLICK_THRESHOLD
) -> DataFrame:
    """Break down daily clicks per ad by blacklisted users, detected offenders and all other users.

    Offenders are excluded from the clean count retroactively, including their clicks before the offence.
    """
    daily_counts = materialize(user_ad_daily_clicks(clicks), "click-counters")
    offenders = detect_blacklist(daily_counts, threshold).select(
        "user_id", lit(False).alias("listed")
    )
    flagged_users = (
        blacklist.select("user_id", lit(True).alias("listed"))
        .union(offenders)
        .groupBy("user_id")
        .agg(bool_or("listed").alias("listed"))
    )
    is_blacklisted = col("listed")
    return (
        lookup_join(daily_counts, flagged_users, "user_id", "left")
        .groupBy("click_day", "ads_id")
        .agg(
            total("click_count").alias("click_count"),
            total("click_count", is_blacklisted).alias("listed_clicks"),
            total("click_count", ~is_blacklisted).alias("offender_clicks"),
            total("click_count", is_blacklisted.isNull()).alias("clean_clicks"),
        )
    )


def rolling_day_offenders(
    clicks: DataFrame, threshold: int = DAILY_CLICK_THRESHOLD
) -> DataFrame:
    """Return user-ad pairs exceeding `threshold` clicks in any 24-hour window, with their rolling and daily peaks.

    Only pairs with more than `threshold` clicks overall can qualify. For those, each click increments a running sum
    and decrements it 24 hours later. Peaks are computed within each minute, then offset by the sum of earlier minutes.
    """
    pair_keys = ["user_id", "ads_id"]
    candidates = materialize(
        user_ad_daily_clicks(clicks)
        .groupBy(*pair_keys)
        .agg(
            F.max("click_count").alias("daily_peak"),
            F.sum("click_count").alias("all_clicks"),
        )
        .filter(col("all_clicks") > threshold),
        "busy-pairs",
    )
    keys = [*pair_keys, "daily_peak"]
    deltas = stack(lit(2), "ts", lit(1), col("ts") + DAY_MS, lit(-1)).alias(
        "at", "change"
    )
    running_sum_in_minute = F.sum("change").over(
        Window.partitionBy(*keys, "minute").orderBy("at")
    )
    count_at_minute_start = F.sum("net").over(
        Window.partitionBy(*keys).orderBy("minute")
    ) - col("net")
    return (
        lookup_join(clicks, candidates, pair_keys)
        .select(*keys, deltas)
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", floor_to_multiple(col("at"), MINUTE_MS))
        .withColumn("rise", running_sum_in_minute)
        .groupBy(*keys, "minute")
        .agg(F.max("rise").alias("rise"), F.sum("change").alias("net"))
        .withColumn("peak", count_at_minute_start + col("rise"))
        .groupBy(*keys)
        .agg(F.max("peak").alias("rolling_peak"))
        .filter(col("rolling_peak") > threshold)
        .select(*pair_keys, "rolling_peak", "daily_peak")
    )
