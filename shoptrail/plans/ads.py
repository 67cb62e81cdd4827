"""Batch analyses of the ad-click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoptrail.folders import create_scratch_folder
from shoptrail.functions.times import SECOND_MS, epoch_seconds, floor_to_multiple
from shoptrail.operators import ads, fraud, sketches
from shoptrail.plans.common import CLICKS_SQL, COUNTERS_SQL, ORDERS_SQL, read_clicks
from shoptrail.reuse import materialize, write_and_read
from shoptrail.sources.tables import read_actions, read_table


def _read_non_blacklisted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.drop_blacklisted(
        read_clicks(spark, data_dir), read_table(spark, data_dir, "ad_blacklist")
    )


def ad_city_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads by clicks per day and city, excluding blacklisted users."""
    totals = ads.ad_click_totals(_read_non_blacklisted_clicks(spark, data_dir))
    return ads.top_area_ads(ads.area_ad_totals(totals, level="city"), level="city")


AD_CITY_TOP_ADS_SQL = f"""
WITH {CLICKS_SQL}
SELECT click_day, city,
       row_number() OVER (PARTITION BY click_day, city ORDER BY count(*) DESC, ads_id)::INT AS rank_no,
       ads_id, count(*) AS click_count
FROM clicks ANTI JOIN ad_blacklist USING (user_id)
GROUP BY click_day, city, ads_id
QUALIFY rank_no <= 3
"""


def ad_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each ad's daily clicks and distinct users by city, area and overall, excluding blacklisted users."""
    return ads.geo_rollup(_read_non_blacklisted_clicks(spark, data_dir))


AD_GEO_ROLLUP_SQL = f"""
WITH {CLICKS_SQL}
SELECT click_day, ads_id, CASE grouping(area, city) WHEN 0 THEN 'city' WHEN 1 THEN 'area' ELSE 'all' END AS geo_level,
       area, city, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM clicks ANTI JOIN ad_blacklist USING (user_id)
GROUP BY click_day, ads_id, ROLLUP (area, city)
"""


def last_hour_clicks(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return each ad's clicks per minute in the dashboard's one-hour window at `as_of` (default: end of the log)."""
    slide_counts = materialize(
        ads.count_clicks_per_slide(read_clicks(spark, data_dir)), "slides"
    )
    if as_of is None:
        window_end = slide_counts.agg(F.max("slide_end")).scalar()
    else:
        window_end = floor_to_multiple(
            lit(epoch_seconds(as_of) * SECOND_MS), ads.SLIDE_MS
        )
    return ads.last_hour_clicks(slide_counts, window_end).drop("first_minute")


LAST_HOUR_CLICKS_SQL = f"""
WITH {CLICKS_SQL}
SELECT ads_id, strftime(make_timestamp(ts * 1000), '%H:%M') AS minute_label, count(*) AS click_count
FROM clicks
WHERE arrival >= (SELECT (max(arrival) // 20000 + 1) * 20000 - 3600000 FROM clicks)
GROUP BY ALL
"""


def ad_sliding_hour_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-hour sliding window with the most clicks for each ad and day."""
    return ads.sliding_hour_peaks(read_clicks(spark, data_dir))


AD_SLIDING_HOUR_PEAKS_SQL = f"""
WITH {CLICKS_SQL}, windows AS (
    SELECT ads_id, (arrival // 20000 + slide) * 20000 AS peak_end, count(*) AS peak_clicks
    FROM (SELECT ads_id, arrival, unnest(range(1, 181)) AS slide FROM clicks)
    GROUP BY ALL
)
SELECT ads_id, strftime(make_timestamp(peak_end * 1000), '%Y-%m-%d') AS end_day, peak_clicks, peak_end
FROM windows
QUALIFY row_number() OVER (PARTITION BY ads_id, end_day ORDER BY peak_clicks DESC, peak_end) = 1
"""


def ad_totals_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily ad totals, retroactively separating out all clicks from blacklisted and over-limit users."""
    return fraud.restate_totals(
        read_clicks(spark, data_dir), read_table(spark, data_dir, "ad_blacklist")
    )


AD_TOTALS_RESTATED_SQL = f"""
WITH {CLICKS_SQL}, {COUNTERS_SQL}, judged AS (
    SELECT *, user_id IN (SELECT user_id FROM ad_blacklist) AS listed,
           user_id IN (SELECT user_id FROM counters WHERE click_count > 100) AS offender
    FROM clicks
)
SELECT click_day, ads_id, count(*) AS click_count, count(*) FILTER (listed) AS listed_clicks,
       count(*) FILTER (offender AND NOT listed) AS offender_clicks,
       count(*) FILTER (NOT offender AND NOT listed) AS clean_clicks
FROM judged
GROUP BY ALL
"""


def ad_rolling_day_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with over 100 clicks on an ad in any 24 hours, even if they evade the daily limit across midnight."""
    return fraud.rolling_day_offenders(read_clicks(spark, data_dir))


AD_ROLLING_DAY_OFFENDERS_SQL = f"""
WITH {CLICKS_SQL}, counted AS (
    SELECT user_id, ads_id, count(*) OVER (PARTITION BY user_id, ads_id, click_day) AS that_day,
           count(*) OVER (
               PARTITION BY user_id, ads_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND 86399999 FOLLOWING
           ) AS from_here
    FROM clicks
)
SELECT user_id, ads_id, max(from_here) AS rolling_peak, max(that_day) AS daily_peak
FROM counted
GROUP BY ALL
HAVING rolling_peak > 100
"""


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily orders per ad using last-click attribution with a one-hour lookback window."""
    return ads.attribute_orders(
        read_clicks(spark, data_dir), read_actions(spark, data_dir)
    )


AD_ORDER_ATTRIBUTION_SQL = f"""
WITH {CLICKS_SQL}, {ORDERS_SQL}, credited AS (
    SELECT order_day, user_id, (
        SELECT ads_id FROM clicks c
        WHERE c.user_id = o.user_id AND ts BETWEEN ordered - 3600000 AND ordered
        ORDER BY ts DESC, ads_id
        LIMIT 1
    ) AS ads_id
    FROM placed_orders o
)
SELECT order_day, ads_id, count(*) AS order_count, count(DISTINCT user_id) AS user_count FROM credited GROUP BY ALL
"""


def ad_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ad-click arrival delays by hour to help choose a streaming watermark."""
    return ads.lateness_profile(read_clicks(spark, data_dir))


AD_LATENESS_PROFILE_SQL = f"""
WITH {CLICKS_SQL}
SELECT strftime(make_timestamp(arrival_us), '%Y-%m-%d %H') AS arrival_hour, count(*) AS click_count,
       count(*) FILTER (arrival < ts) AS early_count, count(*) FILTER (arrival - ts > 4000) AS over_4s,
       count(*) FILTER (arrival - ts > 600000) AS over_10m, count(*) FILTER (arrival - ts > 3600000) AS over_1h,
       count(*) FILTER (arrival // 86400000 <> ts // 86400000) AS other_day_count, max(arrival - ts) AS max_delay_ms
FROM clicks
GROUP BY ALL
"""


def approx_ad_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each ad's daily and seven-day reach from daily sketches written to `reach_sketches` under `output`."""
    path = f"{output or create_scratch_folder(spark, 'reach')}/reach_sketches"
    return sketches.ad_reach(
        write_and_read(
            sketches.daily_reach_sketches(read_clicks(spark, data_dir)), path
        )
    )
