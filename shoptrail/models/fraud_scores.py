"""Score ad-clicking users for automated behaviour, including those who stay under the daily limit."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.times import HOUR_MS, MINUTE_MS, floor_div
from shoptrail.reuse import materialize

# Feature -> (lower threshold, upper threshold, weight). Values are normal up to the lower threshold and fully
# suspicious from the upper one. The weight is the probability of automation given only a fully suspicious value.
SIGNALS = {
    "peak_ad_day_clicks": (10, 60, 0.8),
    "rapid_share": (0.1, 0.6, 0.7),
    "peak_active_hours": (14, 22, 0.6),
    "area_hop_share": (0.25, 0.6, 0.4),
    "clicks_per_action": (3, 15, 0.4),
    "listed": (0, 1, 0.3),
}

# Pseudocount of normal observations added to each share's denominator, since a few clicks are weak evidence.
_SMOOTHING_COUNT = 5


def build_behaviour_features(
    clicks: DataFrame, actions: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return `click_count`, `site_actions` and the features in `SIGNALS`, one row per user with clicks.

    - `peak_ad_day_clicks`: maximum clicks on one ad in one day
    - `rapid_share`: share of clicks that follow another click within the same minute
    - `peak_active_hours`: maximum number of hours with clicks in one day
    - `area_hop_share`: share of active hours with clicks from more than one area
    - `clicks_per_action`: ratio of ad clicks to site actions
    - `listed`: whether the user is in `blacklist`
    """
    minute_of_hour = pmod(floor_div(col("ts"), MINUTE_MS), lit(60)).cast("int")
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute_of_hour)
    hourly = clicks.groupBy(
        "user_id",
        "click_day",
        floor_div(col("ts"), HOUR_MS).alias("hour"),
        "ads_id",
        "area",
    )
    hourly = materialize(
        hourly.agg(count("*").alias("clicks"), bit_or(minute_bit).alias("minutes")),
        "click-cells",
    )

    activity_features = (
        hourly.groupBy("user_id", "click_day", "hour")
        .agg(
            F.sum("clicks").alias("clicks"),
            bit_count(bit_or("minutes")).alias("minutes"),
            (F.min(xxhash64(lower("area"))) != F.max(xxhash64(lower("area")))).alias(
                "hopped"
            ),
        )
        .groupBy("user_id", "click_day")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("minutes").alias("minutes"),
            count("*").alias("hours"),
            count_if("hopped").alias("hops"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            (
                (F.sum("clicks") - F.sum("minutes"))
                / (F.sum("clicks") + _SMOOTHING_COUNT)
            ).alias("rapid_share"),
            F.max("hours").alias("peak_active_hours"),
            (F.sum("hops") / (F.sum("hours") + _SMOOTHING_COUNT)).alias(
                "area_hop_share"
            ),
        )
    )
    peak_clicks = (
        hourly.groupBy("user_id", "click_day", "ads_id")
        .agg(F.sum("clicks").alias("clicks"))
        .groupBy("user_id")
        .agg(F.max("clicks").alias("peak_ad_day_clicks"))
    )
    action_counts = actions.groupBy(col("user_id").cast("string").alias("user_id")).agg(
        count("*").alias("site_actions")
    )
    blacklisted_users = blacklist.select(
        "user_id", lit(True).alias("listed")
    ).distinct()
    return (
        activity_features.join(peak_clicks, "user_id")
        .join(action_counts, "user_id", "left")
        .join(blacklisted_users, "user_id", "left")
        .fillna({"site_actions": 0, "listed": False})
        .withColumn(
            "clicks_per_action",
            col("click_count") / (col("site_actions") + _SMOOTHING_COUNT),
        )
    )


def add_fraud_scores(features: DataFrame) -> DataFrame:
    """Add `fraud_score` (0 to 1) and the strongest signal, `main_signal`, to the output of `build_behaviour_features`.

    The score is a noisy-OR: the probability that at least one signal is correct, assuming independence. It depends
    only on the user's own behaviour, so it can be explained to them and is unaffected by other users' activity.
    """
    signal_scores = {
        name: _weighted_signal_score(name, *params) for name, params in SIGNALS.items()
    }
    score = 1 - reduce(mul, (1 - prob for prob in signal_scores.values()))
    strongest_signal = greatest(
        *(
            struct(prob.alias("chance"), lit(name).alias("name"))
            for name, prob in signal_scores.items()
        )
    )
    return features.select(
        "user_id",
        score.alias("fraud_score"),
        when(score > 0, strongest_signal["name"]).alias("main_signal"),
        "click_count",
        "site_actions",
        *SIGNALS,
    )


def _weighted_signal_score(
    name: str, lower_threshold: float, upper_threshold: float, weight: float
) -> Column:
    scaled_value = (col(name).cast("double") - lower_threshold) / (
        upper_threshold - lower_threshold
    )
    return weight * least(greatest(scaled_value, lit(0.0)), lit(1.0))
