"""User analytics: distinct visitors, retention, sessionization, activity and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches, users
from shoptrail.plans.common import CLICKS_SQL, KIND_SQL, read_clicks, timed_sql
from shoptrail.sources.tables import read_actions, read_table


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user retention, with cohorts defined by first-seen date."""
    return users.user_retention(read_actions(spark, data_dir))


USER_RETENTION_SQL = f"""
WITH {timed_sql(required="user_id")}, active AS (
    SELECT DISTINCT user_id, try_cast(left(action_time, 10) AS DATE) AS active_day FROM timed
), cohorts AS (
    SELECT user_id, min(active_day) AS cohort, count(*) OVER (PARTITION BY min(active_day)) AS cohort_size
    FROM active
    GROUP BY user_id
)
SELECT cohort::VARCHAR AS cohort_day, (active_day - cohort)::INT AS day_offset, count(*) AS user_count, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort, active_day, cohort_size
"""


def user_gap_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions into visits at gaps of over 30 minutes, and count session ids per visit."""
    return users.user_gap_visits(read_actions(spark, data_dir))


USER_GAP_VISITS_SQL = f"""
WITH {timed_sql(required="user_id")}, paused AS (
    SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) > 1800, true) AS starts FROM timed
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY user_id ORDER BY sec))::INT AS visit_no FROM paused
)
SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time,
       count(*) AS step_length, count(DISTINCT session_id) AS session_count
FROM numbered
GROUP BY ALL
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared sessions and report their blacklisted members, to detect ban evasion."""
    return users.linked_accounts(
        read_actions(spark, data_dir), read_table(spark, data_dir, "ad_blacklist")
    )


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and session counts per day and area."""
    return sketches.daily_visitors(
        read_actions(spark, data_dir), read_table(spark, data_dir, "city_info")
    )


def user_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's site activity, purchases, ad clicks and blacklist status for audience segmentation."""
    profiles = read_table(spark, data_dir, "user_info")
    blacklist = read_table(spark, data_dir, "ad_blacklist")
    return users.user_activity(
        read_actions(spark, data_dir), profiles, read_clicks(spark, data_dir), blacklist
    )


USER_ACTIVITY_TABLE_SQL = f"""
WITH {timed_sql(required="user_id")}, {CLICKS_SQL}, seen AS (
    SELECT user_id, min(action_time) AS first_seen, max(action_time) AS last_seen,
           count(DISTINCT left(action_time, 10)) AS days
    FROM timed
    GROUP BY ALL
), done AS (
    SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (kind = 'click') AS clicked,
           count(*) FILTER (kind = 'order') AS ordered, count(*) FILTER (kind = 'pay') AS paid
    FROM (SELECT *, {KIND_SQL} AS kind FROM user_visit_action)
    GROUP BY ALL
), favourites AS (
    SELECT user_id, click_category_id AS top_category_id FROM user_visit_action WHERE click_category_id <> -1
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT user_id, user_id IN (SELECT user_id FROM user_info) AS has_profile, first_seen, last_seen,
       coalesce(days, 0) AS active_days, coalesce(sessions, 0) AS session_count, coalesce(clicked, 0) AS click_count,
       coalesce(ordered, 0) AS order_count, coalesce(paid, 0) AS pay_count, top_category_id,
       (SELECT count(*) FROM clicks c WHERE c.user_id = u.user_id::VARCHAR) AS ad_clicks,
       user_id::VARCHAR IN (SELECT user_id FROM ad_blacklist) AS was_listed
FROM (SELECT user_id FROM user_info UNION SELECT user_id FROM user_visit_action WHERE user_id IS NOT NULL) u
LEFT JOIN seen USING (user_id) LEFT JOIN done USING (user_id) LEFT JOIN favourites USING (user_id)
"""
