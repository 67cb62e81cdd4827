"""Streaming jobs over the action log that run until all available input is processed.

Each job stores its tables and checkpoint in `output`. Rerunning with the same directory reads only new actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.folders import create_scratch_folder
from shoptrail.plans.common import (
    POPULARITY_SQL,
    SESSIONS_SQL,
    TRANSITIONS_SQL,
    category_counts_sql,
    timed_sql,
)
from shoptrail.sources.streams import stream_table
from shoptrail.streaming.actions import (
    CategoryLeaderboardJob,
    PageConversionJob,
    SessionStatsJob,
)
from shoptrail.streaming.job import StreamJob


def _run_until_caught_up(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    job = job_class(spark, output or create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "user_visit_action")).result()


def session_stats_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute session statistics by start hour, updating them as new actions arrive."""
    return _run_until_caught_up(SessionStatsJob, spark, data_dir, output)


SESSION_STATS_STREAM_SQL = f"""
WITH {timed_sql()}, {SESSIONS_SQL}
SELECT left(start_time, 13) AS start_hour, count(*) AS session_count,
       count(*) FILTER (visit_length <= 10000) AS short_count, count(*) FILTER (step_length <= 5) AS shallow_count
FROM sessions
GROUP BY ALL
"""


def top_categories_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live leaderboard of the top ten categories."""
    return _run_until_caught_up(CategoryLeaderboardJob, spark, data_dir, output)


TOP_CATEGORIES_STREAM_SQL = f"""
WITH {category_counts_sql()}
SELECT row_number() OVER (ORDER BY {POPULARITY_SQL})::INT AS rank_no, * FROM category_counts QUALIFY rank_no <= 10
"""


def page_conversion_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain page-to-page conversion rates for the main page flow, handling late and out-of-order actions."""
    return _run_until_caught_up(PageConversionJob, spark, data_dir, output)


PAGE_CONVERSION_STREAM_SQL = (
    f"WITH {timed_sql()}, {TRANSITIONS_SQL} SELECT * FROM main_flow_hops"
)
