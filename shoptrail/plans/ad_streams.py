"""Streaming jobs over the ad-click log that run until all available input is processed.

Each job stores its tables and checkpoint in `output`. Rerunning with the same directory reads only new records.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shoptrail.folders import create_scratch_folder
from shoptrail.functions.times import floor_to_multiple
from shoptrail.operators.clicks import CLICK_FIELDS, arrival_ms
from shoptrail.plans.common import (
    CLICKS_SQL,
    COUNTERS_SQL,
    ORDERS_SQL,
    STREAM_SPLIT_TIME,
    arrived_before,
    read_clicks,
)
from shoptrail.sinks.deliveries import add_to_blacklist
from shoptrail.sinks.stores import TableStore, open_store
from shoptrail.sinks.topics import publish_clicks
from shoptrail.sources.streams import read_click_stream, stream_table
from shoptrail.sources.tables import read_table, table_path
from shoptrail.streaming.bans import (
    BATCH_MS,
    BlacklistJob,
    InclusiveBlacklistJob,
    BlacklistLoader,
    SharedBlacklistJob,
)
from shoptrail.streaming.clickers import (
    AudienceJob,
    ClickSessionizationJob,
    DailyCountersJob,
)
from shoptrail.streaming.conversion import ConversionJob, clicks_and_orders
from shoptrail.streaming.ingest import DeduplicationJob, IngestJob
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.realtime import RealtimeJob, start_kafka_stream
from shoptrail.streaming.recovery import simulate_crash_recovery
from shoptrail.streaming.totals import AreaTopAdsJob, CityTotalsJob
from shoptrail.streaming.trends import LastHourJob, MinuteCountsJob

_MIN_ARRIVAL_DATE = "1900-01-01"

_UNBLOCKED_SQL = f"""{CLICKS_SQL}, numbered AS (
    SELECT *, arrival // 4000 * 4000 AS batch,
           row_number() OVER (PARTITION BY user_id, ads_id, click_day ORDER BY arrival) AS click_no
    FROM clicks ANTI JOIN ad_blacklist USING (user_id)
), bans AS (
    SELECT user_id, min(batch) AS banned_batch FROM numbered WHERE click_no > 100 GROUP BY ALL
), unblocked AS (
    SELECT * FROM numbered LEFT JOIN bans USING (user_id) WHERE banned_batch IS NULL OR batch <= banned_batch
)"""


def _resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "stream")


def _make_blacklist_loader(spark: SparkSession, data_dir: str) -> BlacklistLoader:
    return partial(read_table, spark, data_dir, "ad_blacklist")


def _run_until_caught_up(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(stream_table(job.spark, data_dir, "ads_log")).result()


def ad_click_ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse records into typed clicks, quarantining invalid records with a rejection reason."""
    return _run_until_caught_up(
        IngestJob(spark, _resolve_output_dir(spark, output)), data_dir
    )


AD_CLICK_INGEST_STREAM_SQL = f"""
WITH {CLICKS_SQL}
SELECT log_shard, log_offset,
       CASE WHEN ts IS NOT NULL THEN 'ok'
            WHEN len(pieces) = 5 AND NOT list_contains(pieces, '') THEN 'bad_ts'
            ELSE 'missing_field' END AS status,
       ts, click_day, area, city, user_id, ads_id
FROM (SELECT *, string_split(log_line, ' ')[:5] AS pieces FROM ads_log)
LEFT JOIN clicks USING (log_shard, log_offset)
"""


def ad_click_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate clicks so that redelivered clicks are not billed twice."""
    return _run_until_caught_up(
        DeduplicationJob(spark, _resolve_output_dir(spark, output)), data_dir
    )


AD_CLICK_DEDUP_STREAM_SQL = (
    f"WITH {CLICKS_SQL} SELECT DISTINCT ts, area, city, user_id, ads_id FROM clicks"
)


def user_ad_daily_clicks_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running click counts by day, user and ad over the unfiltered stream."""
    return _run_until_caught_up(
        DailyCountersJob(spark, _resolve_output_dir(spark, output)), data_dir
    )


USER_AD_DAILY_CLICKS_STREAM_SQL = (
    f"WITH {CLICKS_SQL}, {COUNTERS_SQL} SELECT * FROM counters"
)


def ad_blacklist_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extend the blacklist with users who click the same ad more than 100 times in a day."""
    return _run_until_caught_up(
        BlacklistJob(
            spark,
            _resolve_output_dir(spark, output),
            _make_blacklist_loader(spark, data_dir),
        ),
        data_dir,
    )


AD_BLACKLIST_STREAM_SQL = f"""
WITH {_UNBLOCKED_SQL}
SELECT user_id, false AS was_listed, banned_batch FROM bans
UNION ALL SELECT user_id, true, NULL FROM ad_blacklist
"""


def ad_blacklist_inclusive_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find users with at least 100 clicks on the same ad in a day, using the unfiltered stream."""
    return _run_until_caught_up(
        InclusiveBlacklistJob(spark, _resolve_output_dir(spark, output)), data_dir
    )


AD_BLACKLIST_INCLUSIVE_STREAM_SQL = f"""
WITH {CLICKS_SQL}, {COUNTERS_SQL}
SELECT user_id, count(*) AS offence_count, min(click_day) AS first_day, max(click_count) AS max_clicks
FROM counters
WHERE click_count >= 100
GROUP BY ALL
"""


def ad_city_totals_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running click counts by day, area, city and ad, excluding clicks from already blacklisted users."""
    return _run_until_caught_up(
        CityTotalsJob(
            spark,
            _resolve_output_dir(spark, output),
            _make_blacklist_loader(spark, data_dir),
        ),
        data_dir,
    )


AD_CITY_TOTALS_STREAM_SQL = f"""
WITH {_UNBLOCKED_SQL}
SELECT click_day, area, city, ads_id, count(*) AS click_count FROM unblocked GROUP BY ALL
"""


def ad_area_top_ads_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top three ads by unblocked clicks per day and area, as JSON for a dashboard."""
    return _run_until_caught_up(
        AreaTopAdsJob(
            spark,
            _resolve_output_dir(spark, output),
            _make_blacklist_loader(spark, data_dir),
        ),
        data_dir,
    )


AD_AREA_TOP_ADS_STREAM_SQL = f"""
WITH {_UNBLOCKED_SQL}, ranked AS (
    SELECT click_day, area, to_json(ads_id) || ':' || count(*) AS entry,
           row_number() OVER (PARTITION BY click_day, area ORDER BY count(*) DESC, ads_id) AS rank_no
    FROM unblocked
    GROUP BY click_day, area, ads_id
)
SELECT click_day, area, '{{' || string_agg(entry, ',' ORDER BY rank_no) || '}}' AS top_ads
FROM ranked
WHERE rank_no <= 3
GROUP BY click_day, area
"""


def ad_last_hour_trend_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each ad's clicks per minute over the last hour, as JSON for a dashboard."""
    return _run_until_caught_up(
        LastHourJob(spark, _resolve_output_dir(spark, output)), data_dir
    )


AD_LAST_HOUR_TREND_STREAM_SQL = f"""
WITH {CLICKS_SQL}, per_label AS (
    SELECT ads_id, strftime(make_timestamp(ts * 1000), '%H:%M') AS label, count(*) AS n, min(ts) AS earliest
    FROM clicks
    WHERE arrival >= (SELECT (max(arrival) // 20000 + 1) * 20000 - 3600000 FROM clicks)
    GROUP BY ALL
)
SELECT ads_id, sum(n)::BIGINT AS click_count,
       '{{' || string_agg('"' || label || '":' || n, ',' ORDER BY earliest) || '}}' AS trend
FROM per_label
GROUP BY ads_id
"""


def ad_realtime_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
    store: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run the full pipeline (blacklist, counters, totals, top ads, trends) and return the serving store's contents.

    `source` defaults to `ads_log`; `store` and `checkpoint` default to locations under `output`.
    If `checkpoint` is given without `output`, the job's tables are stored under it so that the two stay together.
    """
    output_dir = _resolve_output_dir(
        spark, output or (checkpoint and f"{checkpoint}/tables")
    )
    serving_store = TableStore(spark, store or f"{output_dir}/store")
    records = read_click_stream(spark, source or table_path(data_dir, "ads_log"))
    RealtimeJob(
        spark, output_dir, serving_store, _make_blacklist_loader(spark, data_dir)
    ).catch_up(records, checkpoint)
    return serving_store.read()


AD_REALTIME_JOB_SQL = f"""
SELECT * FROM (
    WITH {_UNBLOCKED_SQL}
    SELECT 'user:ads:dayclick' AS store_key, concat_ws(':', user_id, ads_id, click_day) AS store_field,
           count(*)::VARCHAR AS store_value
    FROM unblocked
    GROUP BY ALL
    UNION ALL
    SELECT 'day:area:city:adsCount', concat_ws(':', click_day, area, city, ads_id), count(*)::VARCHAR
    FROM unblocked
    GROUP BY ALL
)
UNION ALL SELECT 'top3_ads_per_day:' || click_day, area, top_ads FROM ({AD_AREA_TOP_ADS_STREAM_SQL})
UNION ALL SELECT 'last_hour_ads_click', ads_id, trend FROM ({AD_LAST_HOUR_TREND_STREAM_SQL})
UNION ALL SELECT 'blacklist', user_id, '' FROM ({AD_BLACKLIST_STREAM_SQL})
"""


def ad_live_topic_tail(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    group: str = "dashboard",
    store: str | None = None,
    kafka_servers: str | None = None,
    seconds: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Consume a topic as a consumer group in four-second micro-batches and return the serving store's entries.

    A new group starts from the latest offsets of an explicit `topic`. The default topic, `ads_log`, is read from the
    beginning. `store` is a `redis://` URL or a directory. After `seconds`, the job stops as soon as it has caught up.
    Rerunning with the same `output` resumes from that point.
    """
    output_dir = _resolve_output_dir(spark, output)
    job = RealtimeJob(
        spark,
        output_dir,
        open_store(spark, store or f"{output_dir}/store"),
        _make_blacklist_loader(spark, data_dir),
    )
    joined_at = None if topic else _MIN_ARRIVAL_DATE
    query = start_kafka_stream(
        job,
        topic or table_path(data_dir, "ads_log"),
        group,
        kafka_servers,
        joined_at=joined_at,
    )
    try:
        if seconds:
            query.awaitTermination(seconds)
        query.processAllAvailable()
    finally:
        query.stop()
    return job.result()


AD_LIVE_TOPIC_TAIL_SQL = AD_REALTIME_JOB_SQL


def ad_click_replay(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish clicks to a topic in two parts, consume after each, and count the consumed clicks per batch."""
    output_dir = _resolve_output_dir(spark, output)
    topic = topic or f"{output_dir}/topic"
    is_before_split = arrived_before(STREAM_SPLIT_TIME)
    for predicate in (is_before_split, ~is_before_split):
        publish_clicks(read_clicks(spark, data_dir).filter(predicate), topic)
        consumer = IngestJob(spark, f"{output_dir}/consumer").catch_up(
            read_click_stream(spark, topic)
        )
    batch_start = floor_to_multiple(arrival_ms(), BATCH_MS).alias("batch_start")
    return (
        consumer.clicks.read()
        .groupBy(batch_start, *CLICK_FIELDS)
        .agg(count("*").alias("copy_count"))
    )


AD_CLICK_REPLAY_SQL = f"""
WITH {CLICKS_SQL}
SELECT arrival // 4000 * 4000 AS batch_start, ts, area, city, user_id, ads_id, count(*) AS copy_count
FROM clicks
GROUP BY ALL
"""


def ad_shared_blacklist_stream(
    spark: SparkSession,
    data_dir: str,
    listed_at: str = STREAM_SPLIT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Count accepted and blocked clicks per user when `ad_blacklist` is merged into a running job's blacklist.

    Replays the log up to `listed_at`, which must be the start of a batch, then updates the stored blacklist from
    outside the job and replays the remaining records.
    """
    output_dir = _resolve_output_dir(spark, output)
    records = read_table(spark, data_dir, "ads_log")
    topic = f"{output_dir}/topic"
    blacklist_path = f"{output_dir}/blacklist"
    records.filter(arrived_before(listed_at)).write.parquet(topic)
    job = SharedBlacklistJob(spark, output_dir, blacklist_path)
    query = job.start(read_click_stream(spark, topic), every="0 seconds")
    try:
        query.processAllAvailable()
        add_to_blacklist(read_table(spark, data_dir, "ad_blacklist"), blacklist_path)
        records.filter(~arrived_before(listed_at)).write.parquet(topic, "append")
        # The first call can return early if a file listing started before the write finished.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()


AD_SHARED_BLACKLIST_STREAM_SQL = f"""
WITH {CLICKS_SQL}, batched AS (
    SELECT *, arrival // 4000 * 4000 AS batch,
           arrival >= epoch_ms(TIMESTAMP '{STREAM_SPLIT_TIME}') AND user_id IN (FROM ad_blacklist) AS listed,
           row_number() OVER (PARTITION BY user_id, ads_id, click_day ORDER BY arrival) AS click_no
    FROM clicks
), bans AS (
    SELECT user_id, min(batch) AS banned_batch FROM batched WHERE click_no > 100 AND NOT listed GROUP BY ALL
), tallies AS (
    SELECT user_id, count(*) AS clicks, count(*) FILTER (listed OR batch > banned_batch) AS blocked
    FROM batched LEFT JOIN bans USING (user_id)
    GROUP BY ALL
)
SELECT user_id,
       CASE WHEN user_id IN (SELECT user_id FROM bans) THEN 'job'
            WHEN user_id IN (FROM ad_blacklist) THEN 'outside' END AS banned_by,
       coalesce(clicks - blocked, 0) AS counted_clicks, coalesce(blocked, 0) AS blocked_clicks
FROM tallies FULL JOIN ad_blacklist USING (user_id)
"""


def ad_realtime_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: str = STREAM_SPLIT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Simulate a crash at `stop_at`, replay that micro-batch on restart, and reconcile counters with totals."""
    output_dir = _resolve_output_dir(spark, output)
    job = simulate_crash_recovery(
        lambda: CityTotalsJob(
            spark, output_dir, _make_blacklist_loader(spark, data_dir)
        ),
        read_table(spark, data_dir, "ads_log"),
        arrived_before(stop_at),
    )
    join_keys = ["click_day", "ads_id"]
    counters = (
        job.guard.counters.read()
        .groupBy(join_keys)
        .agg(
            F.sum("click_count").alias("counter_clicks"), count("*").alias("user_count")
        )
    )
    totals = (
        job.totals.read()
        .groupBy(join_keys)
        .agg(F.sum("click_count").alias("total_clicks"))
    )
    return counters.join(totals, join_keys, "full").select(
        *join_keys, "counter_clicks", "total_clicks", "user_count"
    )


AD_REALTIME_RESTART_SQL = f"""
WITH {_UNBLOCKED_SQL}
SELECT click_day, ads_id, count(*) AS counter_clicks, count(*) AS total_clicks, count(DISTINCT user_id) AS user_count
FROM unblocked
GROUP BY ALL
"""


def ad_minute_counts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count clicks per ad and event-time minute, dropping those that arrive more than ten minutes early or late."""
    return _run_until_caught_up(
        MinuteCountsJob(spark, _resolve_output_dir(spark, output)), data_dir
    )


AD_MINUTE_COUNTS_STREAM_SQL = f"""
WITH {CLICKS_SQL}
SELECT ads_id, strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M') AS click_minute, count(*) AS click_count
FROM clicks
WHERE abs(arrival_us - ts * 1000) <= 600000000
GROUP BY ALL
"""


def ad_click_runs_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's clicks for fraud detection, splitting at gaps longer than one minute."""
    return _run_until_caught_up(
        ClickSessionizationJob(spark, _resolve_output_dir(spark, output)), data_dir
    )


AD_CLICK_RUNS_STREAM_SQL = f"""
WITH {CLICKS_SQL}, paused AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 60000, true) AS starts FROM clicks
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS run_no FROM paused
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS click_count, count(DISTINCT ads_id) AS ad_count
FROM numbered
GROUP BY user_id, run_no
"""


def ad_audience_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each ad's clicks by user gender and age band."""
    return _run_until_caught_up(
        AudienceJob(
            spark,
            _resolve_output_dir(spark, output),
            read_table(spark, data_dir, "user_info"),
        ),
        data_dir,
    )


AD_AUDIENCE_STREAM_SQL = f"""
WITH {CLICKS_SQL}
SELECT ads_id, u.user_id IS NOT NULL AS known_user, gender, (floor(age / 10) * 10)::BIGINT AS age_band,
       count(*) AS click_count
FROM clicks c LEFT JOIN user_info u ON u.user_id::VARCHAR = c.user_id
GROUP BY ALL
"""


def ad_conversion_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count daily clicks and conversions per ad. A click converts if its user places an order within 30 minutes."""
    events = clicks_and_orders(
        stream_table(spark, data_dir, "ads_log"),
        stream_table(spark, data_dir, "user_visit_action"),
    )
    return (
        ConversionJob(spark, _resolve_output_dir(spark, output))
        .catch_up(events)
        .result()
    )


AD_CONVERSION_STREAM_SQL = f"""
WITH {CLICKS_SQL}, {ORDERS_SQL}, judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM placed_orders o WHERE o.user_id = c.user_id AND ordered BETWEEN ts AND ts + 1800000
    ) AS converted
    FROM clicks c
)
SELECT click_day, ads_id, count(*) AS click_count, count(*) FILTER (converted) AS converted_count
FROM judged
GROUP BY ALL
"""
