"""Session analytics over the full action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sampling, sessions, sketches
from shoptrail.operators.actions import hot_session_predicate
from shoptrail.plans.common import SESSIONS_SQL, timed_sql
from shoptrail.sources.tables import read_actions, read_table


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summaries(read_actions(spark, data_dir))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start time, depth and duration of each session."""
    return sessions.session_metrics(read_actions(spark, data_dir))


SESSION_METRICS_SQL = f"WITH {timed_sql()}, {SESSIONS_SQL} SELECT * FROM sessions"


def session_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's search keywords and clicked, ordered and paid products in chronological order."""
    actions = read_actions(spark, data_dir)
    return sessions.session_details(actions, hot_session_predicate(actions))


SESSION_DETAILS_SQL = f"""
WITH {timed_sql()}, {SESSIONS_SQL}, lists AS (
    SELECT session_id,
           coalesce(string_agg(search_keyword, ',' ORDER BY sec, search_keyword), '') AS search_keywords,
           coalesce(string_agg(clicked, ',' ORDER BY sec, clicked), '') AS click_product_ids,
           coalesce(string_agg(order_product_ids, ',' ORDER BY sec, order_product_ids), '') AS order_product_ids,
           coalesce(string_agg(pay_product_ids, ',' ORDER BY sec, pay_product_ids), '') AS pay_product_ids
    FROM (SELECT *, nullif(click_product_id, -1)::VARCHAR AS clicked FROM timed)
    GROUP BY ALL
)
SELECT * FROM sessions JOIN lists USING (session_id)
"""


def session_details_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate keywords and products per session and minute to keep rows small for very long sessions."""
    return sessions.session_details_by_minute(read_actions(spark, data_dir))


SESSION_DETAILS_BY_MINUTE_SQL = f"""
WITH {timed_sql()}
SELECT session_id, min(action_time) AS start_time, count(*) AS step_length,
       (max(sec) - min(sec)) * 1000 AS visit_length,
       string_agg(search_keyword, ',' ORDER BY sec, search_keyword) AS search_keywords,
       string_agg(clicked, ',' ORDER BY sec, clicked) AS click_product_ids,
       string_agg(order_product_ids, ',' ORDER BY sec, order_product_ids) AS order_product_ids,
       string_agg(pay_product_ids, ',' ORDER BY sec, pay_product_ids) AS pay_product_ids
FROM (SELECT *, nullif(click_product_id, -1)::VARCHAR AS clicked FROM timed)
GROUP BY session_id, left(action_time, 16)
"""


def session_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day: in total, by duration bucket and by depth bucket."""
    return sessions.session_label_counts(_summaries(spark, data_dir))


SESSION_LABEL_COUNTS_SQL = f"""
WITH {timed_sql()}, {SESSIONS_SQL}, labelled AS (
    SELECT left(start_time, 10) AS start_day, unnest([
        'session_count',
        if(visit_length <= 10000, 'visitLength_10_le', 'visitLength_10_gt'),
        if(step_length <= 5, 'visitStep_5_le', 'visitStep_5_gt')
    ]) AS label
    FROM sessions
)
SELECT start_day, label, count(*) AS label_count FROM labelled GROUP BY ALL
"""


def session_stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short, shallow and paying sessions by gender, occupation and age band."""
    return sessions.session_stats_by_segment(
        read_actions(spark, data_dir), read_table(spark, data_dir, "user_info")
    )


SESSION_STATS_BY_SEGMENT_SQL = f"""
WITH {timed_sql()}, paired AS (
    SELECT session_id, sec, pay_product_ids,
           unnest(['gender', 'professional', 'age_band']) AS dimension,
           unnest([gender, professional, (floor(age / 10) * 10)::BIGINT::VARCHAR]) AS segment
    FROM timed JOIN user_info USING (user_id)
), sessions AS (
    SELECT dimension, segment, session_id,
           max(sec) - min(sec) AS duration, count(*) AS steps, count(pay_product_ids) AS payments
    FROM paired
    GROUP BY ALL
)
SELECT dimension, segment, count(*) AS session_count, count(*) FILTER (duration <= 10) AS short_count,
       count(*) FILTER (steps <= 5) AS shallow_count, count(*) FILTER (payments > 0) AS paying_count
FROM sessions
GROUP BY ALL
"""


def session_sample_exact(
    spark: SparkSession,
    data_dir: str,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a uniform random sample of exactly `size` sessions (1,000 by default)."""
    sampled_sessions = sampling.sample_exact(
        _summaries(spark, data_dir), "session_id", size, seed
    )
    return sampled_sessions.select("draw_no", "session_id", *sessions.metric_columns())


def hourly_quota(
    spark: SparkSession, data_dir: str, size: int = sampling.SAMPLE_SIZE
) -> DataFrame:
    """Compute the session count and proportional sample quota per start hour, for deriving sampling weights."""
    return sampling.hourly_quota_report(_summaries(spark, data_dir), size)


HOURLY_QUOTA_SQL = f"""
WITH {timed_sql()}, {SESSIONS_SQL}
SELECT left(start_time, 13) AS start_hour, count(*) AS session_count,
       least(count(*), floor(count(*) * 1000 / (SELECT count(*) FROM sessions) + 0.5))::BIGINT AS quota
FROM sessions
GROUP BY start_hour
"""


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of session duration and depth per start day."""
    return sketches.session_quantiles(_summaries(spark, data_dir))
