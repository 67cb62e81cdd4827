"""Site search analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import search
from shoptrail.plans.common import timed_sql
from shoptrail.sources.tables import read_actions

_KEYWORD_SQL = (
    r"trim(regexp_replace(lower(search_keyword), '[ \t\r\n]+', ' ', 'g'), ' ')"
)


def daily_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 search keywords per day."""
    return search.daily_top_keywords(read_actions(spark, data_dir))


DAILY_TOP_KEYWORDS_SQL = f"""
WITH keywords AS (
    SELECT action_date, {_KEYWORD_SQL} AS keyword,
           count(*) AS search_count, count(DISTINCT session_id) AS session_count
    FROM user_visit_action
    WHERE keyword <> ''
    GROUP BY ALL
)
SELECT action_date, row_number() OVER (PARTITION BY action_date ORDER BY search_count DESC, keyword)::INT AS rank_no,
       keyword, search_count, session_count
FROM keywords
QUALIFY rank_no <= 10
"""


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each product click to the most recent search in its session and aggregate by keyword."""
    return search.search_click_attribution(read_actions(spark, data_dir))


SEARCH_CLICK_ATTRIBUTION_SQL = f"""
WITH {timed_sql()}, searches AS (
    SELECT session_id, sec, {_KEYWORD_SQL} AS keyword FROM timed WHERE keyword <> ''
), credits AS (
    SELECT keyword, count(*) AS clicks, count(DISTINCT click_product_id) AS products
    FROM (SELECT * FROM timed WHERE click_product_id <> -1) c
    ASOF JOIN (SELECT session_id, sec, min(keyword) AS keyword FROM searches GROUP BY ALL) s
        ON c.session_id = s.session_id AND c.sec >= s.sec
    GROUP BY ALL
)
SELECT keyword, count(*) AS search_count, coalesce(clicks, 0) AS click_count, coalesce(products, 0) AS product_count
FROM searches LEFT JOIN credits USING (keyword)
GROUP BY ALL
"""
