"""Search keyword rankings and search-to-click attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, stack, when

from shoptrail.functions.counts import total
from shoptrail.functions.text import normalize_keyword
from shoptrail.operators.actions import hot_session_predicate, filter_session_actions
from shoptrail.operators.ranking import descending_key, top_k
from shoptrail.operators.timelines import with_asof_value
from shoptrail.sources.schemas import NO_ID


def _is_search() -> Column:
    return col("search_keyword").rlike(r"[^ \t\r\n]")


def filter_searches(actions: DataFrame) -> DataFrame:
    """Filter `actions` to non-blank searches and add the normalized search text as `keyword`."""
    return actions.filter(_is_search()).withColumn(
        "keyword", normalize_keyword(col("search_keyword"))
    )


def daily_top_keywords(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most searched keywords per date, with search counts and distinct session counts."""
    counts = (
        filter_searches(actions)
        .groupBy("action_date", "keyword")
        .agg(
            count("*").alias("search_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    top_keywords = top_k(
        counts, k, [descending_key("search_count"), "keyword"], per=["action_date"]
    )
    return top_keywords.select(
        "action_date", "rank_no", "keyword", "search_count", "session_count"
    )


def search_click_attribution(actions: DataFrame) -> DataFrame:
    """Count searches and product clicks per keyword, attributing each click to its session's most recent search."""
    product_id = nullif("click_product_id", lit(NO_ID))
    events = filter_session_actions(
        actions.filter(product_id.isNotNull() | _is_search())
    ).select(
        "session_id",
        "second",
        when(_is_search(), normalize_keyword(col("search_keyword"))).alias("mark"),
        product_id.alias("product_id"),
    )
    is_click = col("product_id").isNotNull()
    search_and_click_rows = stack(
        lit(2), "mark", lit(None), when(is_click, col("latest_mark")), "product_id"
    )
    return (
        with_asof_value(events, "session_id", hot_session_predicate(actions))
        .select("copies", search_and_click_rows.alias("keyword", "product_id"))
        .filter(col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(
            total("copies", ~is_click).alias("search_count"),
            total("copies", is_click).alias("click_count"),
            count_distinct("product_id").alias("product_count"),
        )
    )
