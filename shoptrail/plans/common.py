"""Default job parameters and shared SQL fragments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from shoptrail.functions.times import epoch_seconds
from shoptrail.operators.clicks import parse_ad_clicks
from shoptrail.sources.tables import read_table

DEFAULT_TASK_ID = "task-0"
DEFAULT_CONDITIONS = (
    '{"startDate": "2024-02-26", "endDate": "2024-03-10", "startAge": "20", "endAge": "50", '
    '"targetPageFlow": "1,2,3,4,5,6,7"}'
)
SECOND_DELIVERY_START = "2024-03-04"
"""Action date at which incremental load jobs split the log into two batches."""
STREAM_SPLIT_TIME = "2024-03-04 12:00:00"
"""Arrival time at which two-phase jobs split the ad click stream."""
HOLDOUT_START = "2024-03-08 00:00:00"
"""Start of the holdout period. Models are trained on actions before this time."""


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse ad clicks from `ads_log`."""
    return parse_ad_clicks(read_table(spark, data_dir, "ads_log"))


def arrived_before(cutoff_time: str) -> Column:
    """Build a filter for records that arrived before a UTC cutoff. Supports Parquet predicate pushdown."""
    return col("arrived_at") < timestamp_seconds(lit(epoch_seconds(cutoff_time)))


def timed_sql(source: str = "user_visit_action", required: str = "session_id") -> str:
    """Build the `timed` CTE: rows of `source` with a valid timestamp and a non-null `required` column.

    Adds the timestamp in epoch seconds as `sec`.
    """
    return f"""timed AS (
    SELECT *, epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS sec
    FROM {source}
    WHERE {required} IS NOT NULL
      AND strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = action_time
)"""


def category_counts_sql(source: str = "user_visit_action", by: str = "") -> str:
    """Build the `category_counts` CTE over `source`. `by` lists extra grouping columns, each with a trailing comma."""
    return f"""category_counts AS (
    SELECT {by} category_id,
           count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count,
           count(*) FILTER (kind = 'pay') AS pay_count
    FROM (
        SELECT {by} {KIND_SQL} AS kind,
               unnest(string_split(
                   coalesce(nullif(click_category_id, -1)::VARCHAR, order_category_ids, pay_category_ids), ','
               )) AS category_id
        FROM {source}
    )
    WHERE category_id <> ''
    GROUP BY ALL
)"""


KIND_SQL = """CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
    WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'other' END"""

POPULARITY_SQL = "click_count DESC, order_count DESC, pay_count DESC, category_id"

AUDIENCE_SQL = """audience AS (
    SELECT a.* FROM user_visit_action a JOIN user_info u USING (user_id)
    WHERE action_date > '2024-02-26' AND action_date < '2024-03-10' AND age > 20 AND age < 50
)"""

SESSIONS_SQL = """sessions AS (
    SELECT session_id, min(action_time) AS start_time, count(*) AS step_length,
           (max(sec) - min(sec)) * 1000 AS visit_length
    FROM timed
    GROUP BY ALL
)"""

TRANSITIONS_SQL = """steps AS (
    SELECT session_id, page_id AS from_page, lead(page_id) OVER path AS to_page,
           sec AS from_sec, lead(sec) OVER path AS to_sec, row_number() OVER path AS step_no
    FROM timed
    WINDOW path AS (PARTITION BY session_id ORDER BY sec, page_id)
), transitions AS (
    SELECT *, transition_count / visit_count AS rate
    FROM (SELECT from_page, to_page, count(*) AS transition_count FROM steps WHERE to_page IS NOT NULL GROUP BY ALL)
    JOIN (SELECT from_page, count(*) AS visit_count FROM steps GROUP BY ALL) USING (from_page)
), main_flow_hops AS (
    SELECT from_page || '_' || to_page AS page_step, transition_count, visit_count, rate
    FROM transitions
    WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1
)"""

CLICKS_SQL = """clicks AS (
    SELECT log_shard, log_offset, epoch_us(arrived_at) AS arrival_us, epoch_us(arrived_at) // 1000 AS arrival,
           try_cast(p[1] AS BIGINT) AS ts, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS click_day,
           p[2] AS area, p[3] AS city, p[4] AS user_id, p[5] AS ads_id
    FROM (SELECT *, string_split(log_line, ' ') AS p FROM ads_log)
    WHERE regexp_full_match(p[1], '[0-9]{1,13}') AND p[2] <> '' AND p[3] <> '' AND p[4] <> '' AND p[5] <> ''
)"""

COUNTERS_SQL = "counters AS (SELECT click_day, user_id, ads_id, count(*) AS click_count FROM clicks GROUP BY ALL)"

ORDERS_SQL = f"""{timed_sql(required="user_id")}, placed_orders AS (
    SELECT user_id::VARCHAR AS user_id, sec * 1000 AS ordered, left(action_time, 10) AS order_day
    FROM timed
    WHERE order_product_ids IS NOT NULL
)"""
