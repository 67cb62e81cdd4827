"""Aggregate parsed ad clicks by location and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    sort_array,
    stack,
    struct,
    unix_seconds,
    when,
)

from shoptrail.functions.text import counts_to_json
from shoptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    epoch_ms_to_date,
    floor_to_multiple,
    format_time,
    floor_div,
)
from shoptrail.operators.actions import filter_timed_actions
from shoptrail.operators.clicks import arrival_ms
from shoptrail.operators.ranking import descending_key, top_k
from shoptrail.operators.skew import detect_hot_keys
from shoptrail.operators.timelines import with_asof_value
from shoptrail.reuse import materialize

TOTALS_KEY_COLUMNS = ("click_day", "area", "city", "ads_id")
TOP_ADS = 3

# Duration and slide interval of the "last hour" window, which is based on arrival time.
WINDOW_MS = HOUR_MS
SLIDE_MS = 20 * SECOND_MS


def ad_click_totals(clicks: DataFrame) -> DataFrame:
    """Compute `click_count` per day, area, city and ad. Supports batch and streaming input."""
    return clicks.groupBy(*TOTALS_KEY_COLUMNS).agg(F.count("*").alias("click_count"))


def area_ad_totals(totals: DataFrame, level: str = "area") -> DataFrame:
    """Sum `ad_click_totals` per day, ad and `level`, which is `area` or `city` (grouped by name only)."""
    return totals.groupBy("click_day", level, "ads_id").agg(
        F.sum("click_count").alias("click_count")
    )


def top_area_ads(
    area_totals: DataFrame, k: int = TOP_ADS, level: str = "area"
) -> DataFrame:
    """Return the `k` most clicked ads per day and location in `area_ad_totals`, breaking ties by lowest id string."""
    ranked_ads = top_k(
        area_totals,
        k,
        [descending_key("click_count"), "ads_id"],
        per=["click_day", level],
    )
    return ranked_ads.select("click_day", level, "rank_no", "ads_id", "click_count")


def _collect_sorted_entries(sort_column: str, label_column: str) -> Column:
    entry = struct(
        sort_column, col(label_column).alias("label"), col("click_count").alias("count")
    )
    return sort_array(collect_list(entry))


def top_ads_json(
    ranked_ads: DataFrame, level: str = "area", shape: str = "object"
) -> DataFrame:
    """Group `top_area_ads` by day and location, serializing the ads and their counts as JSON in `top_ads`."""
    top_ads = counts_to_json(_collect_sorted_entries("rank_no", "ads_id"), shape)
    return ranked_ads.groupBy("click_day", level).agg(top_ads.alias("top_ads"))


def geo_rollup(clicks: DataFrame) -> DataFrame:
    """Count clicks and exact distinct users per day and ad at the city, area and overall levels."""
    ad_keys = ["click_day", "ads_id"]
    level = (
        when(col("area").isNull(), "all")
        .when(col("city").isNull(), "area")
        .otherwise("city")
    )
    return (
        clicks.groupingSets(
            [[*ad_keys, "area", "city"], [*ad_keys, "area"], ad_keys],
            *ad_keys,
            "area",
            "city",
        )
        .agg(
            F.count("*").alias("click_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .select(
            *ad_keys,
            level.alias("geo_level"),
            "area",
            "city",
            "click_count",
            "user_count",
        )
    )


def lateness_profile(clicks: DataFrame) -> DataFrame:
    """Count clicks per arrival hour that arrived early, or more than 4 seconds, 10 minutes and 1 hour late."""
    delay = arrival_ms() - col("ts")
    metrics = {
        "click_count": F.count("*"),
        "early_count": count_if(delay < 0),
        "over_4s": count_if(delay > 4 * SECOND_MS),
        "over_10m": count_if(delay > 10 * MINUTE_MS),
        "over_1h": count_if(delay > HOUR_MS),
        "other_day_count": count_if(
            epoch_ms_to_date(arrival_ms()) != epoch_ms_to_date(col("ts"))
        ),
        "max_delay_ms": F.max(delay),
    }
    return (
        clicks.groupBy(
            floor_to_multiple(unix_seconds("arrived_at"), 3_600).alias("hour")
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(format_time(col("hour"), "hour").alias("arrival_hour"), *metrics)
    )


def first_window_end() -> Column:
    """Return the end of the first sliding window that contains a click, in epoch milliseconds."""
    return floor_to_multiple(arrival_ms(), SLIDE_MS) + SLIDE_MS


def count_clicks_per_slide(clicks: DataFrame) -> DataFrame:
    """Count clicks per slide interval, ad and event-time minute. Window totals are sums of these partial counts."""
    slide_end = first_window_end().alias("slide_end")
    minute = floor_to_multiple(col("ts"), MINUTE_MS).alias("minute")
    return clicks.groupBy(slide_end, "ads_id", minute).agg(
        F.count("*").alias("click_count")
    )


def in_window(slide_end: Column, window_end: Column) -> Column:
    """Check whether the slide ending at `slide_end` falls within the window ending at `window_end`."""
    return (slide_end > window_end - WINDOW_MS) & (slide_end <= window_end)


def last_hour_clicks(slide_counts: DataFrame, window_end: Column) -> DataFrame:
    """Sum one window of `count_clicks_per_slide` per ad and `HH:mm` label, merging equal labels across days."""
    label = format_time(floor_div(col("minute"), SECOND_MS), "clock").alias(
        "minute_label"
    )
    return (
        slide_counts.filter(in_window(col("slide_end"), window_end))
        .groupBy("ads_id", label)
        .agg(
            F.sum("click_count").alias("click_count"),
            F.min("minute").alias("first_minute"),
        )
    )


def last_hour_trend(minute_counts: DataFrame, shape: str = "object") -> DataFrame:
    """Group `last_hour_clicks` by ad, serializing its minute counts (at most 1,440) in time order as JSON in `trend`."""
    trend = counts_to_json(
        _collect_sorted_entries("first_minute", "minute_label"), shape
    )
    return minute_counts.groupBy("ads_id").agg(
        F.sum("click_count").alias("click_count"), trend.alias("trend")
    )


def sliding_hour_peaks(clicks: DataFrame) -> DataFrame:
    """Return each ad's peak click count over windows ending on each day, and the earliest window end with that peak.

    Each slide's count is added to and subtracted from a running sum once, instead of being replicated to 180 windows.
    A slide still in the window at midnight is also added to the next day, so days can be processed independently.
    """
    entry_time = col("slide_end")
    count = col("count")
    expiry_time = entry_time + WINDOW_MS
    midnight = when(
        epoch_ms_to_date(expiry_time) != epoch_ms_to_date(entry_time),
        floor_to_multiple(expiry_time, DAY_MS),
    )
    deltas = stack(
        lit(3), entry_time, count, midnight, count, expiry_time, -count
    ).alias("peak_end", "change")
    day_window = Window.partitionBy("ads_id", "end_day")
    return (
        clicks.groupBy("ads_id", first_window_end().alias("slide_end"))
        .count()
        .select("ads_id", deltas)
        .filter(col("peak_end").isNotNull())
        .withColumn("end_day", epoch_ms_to_date(col("peak_end")).cast("string"))
        .withColumn("peak_clicks", F.sum("change").over(day_window.orderBy("peak_end")))
        .withColumn("highest", F.max("peak_clicks").over(day_window))
        .filter((col("peak_clicks") == col("highest")) & (col("highest") > 0))
        .groupBy("ads_id", "end_day", "peak_clicks")
        .agg(F.min("peak_end").alias("peak_end"))
    )


def placed_orders(actions: DataFrame) -> DataFrame:
    """Return `user_id` (cast to string to match ad clicks) and `second` for each product order by a logged-in user."""
    return filter_timed_actions(actions, "user_id", "order_product_ids").select(
        col("user_id").cast("string"), "second"
    )


def attribute_orders(
    clicks: DataFrame, actions: DataFrame, lookback_ms: int = HOUR_MS
) -> DataFrame:
    """Attribute each order to the user's last ad click within `lookback_ms`, and count per order day and ad.

    Unattributed orders are counted under a null ad. Ties between simultaneous clicks go to the lowest ad id.
    """
    click_events = clicks.select(
        "user_id",
        floor_div(col("ts") + (SECOND_MS - 1), SECOND_MS).alias("second"),
        struct((-col("ts")).alias("minus_ts"), "ads_id").alias("mark"),
    )
    events = materialize(
        placed_orders(actions).unionByName(click_events, allowMissingColumns=True),
        "clicks-and-orders",
    )
    order_time_ms = col("second") * SECOND_MS
    attributed_ad = when(
        order_time_ms + col("latest_mark.minus_ts") <= lookback_ms,
        col("latest_mark.ads_id"),
    )
    return (
        with_asof_value(events, "user_id", detect_hot_keys(events, "user_id"))
        .filter(col("mark").isNull())
        .groupBy(
            epoch_ms_to_date(order_time_ms).cast("string").alias("order_day"),
            attributed_ad.alias("ads_id"),
        )
        .agg(
            F.sum("copies").alias("order_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
