"""Product metrics: clicks, orders, payments and click-to-click transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    posexplode,
    try_divide,
    when,
)

from shoptrail.functions.text import split_ids
from shoptrail.functions.times import format_time
from shoptrail.operators import graphs
from shoptrail.operators.actions import (
    ACTION_KINDS,
    hot_session_predicate,
    filter_session_actions,
    filter_timed_actions,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timelines import with_lead_rows
from shoptrail.reuse import materialize
from shoptrail.sources.schemas import NO_ID


def product_clicks(actions: DataFrame) -> DataFrame:
    """Filter `actions` to product clicks and add the clicked product as `product_id`."""
    return actions.filter(col("click_product_id") != NO_ID).withColumn(
        "product_id", col("click_product_id")
    )


def product_conversion(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Return click, order and payment counts, conversion rates and the seller label per product id (as a string).

    The three counts are independent, so one action may contribute to several and a rate may exceed 1.
    """
    clicked_ids = when(
        col("click_product_id") != NO_ID, array(col("click_product_id").cast("string"))
    )
    ids_by_kind = array(
        clicked_ids,
        split_ids(col("order_product_ids")),
        split_ids(col("pay_product_ids")),
    )
    counts = (
        actions.select(posexplode(ids_by_kind).alias("kind", "ids"))
        .select("kind", explode("ids").alias("product_id"))
        .groupBy("product_id")
        .agg(
            *(
                count_if(col("kind") == index).alias(f"{kind}_count")
                for index, kind in enumerate(ACTION_KINDS)
            )
        )
    )
    seller_labels = products.groupBy(
        col("product_id").cast("string").alias("product_id")
    ).agg(F.min("extend_info").alias("extend_info"))
    return counts.join(seller_labels, "product_id", "left").select(
        "product_id",
        "extend_info",
        "click_count",
        "order_count",
        "pay_count",
        try_divide("order_count", "click_count").alias("order_rate"),
        try_divide("pay_count", "order_count").alias("pay_rate"),
    )


def order_payment_delay(actions: DataFrame) -> DataFrame:
    """Return the first order, the first payment at or after it and the delay in seconds, per user and ordered product."""

    def explode_product_ids(column: str) -> DataFrame:
        product_id = explode(split_ids(col(column))).alias("product_id")
        return filter_timed_actions(actions, "user_id", column).select(
            "user_id", product_id, "second"
        )

    keys = ["user_id", "product_id"]
    first_orders = (
        explode_product_ids("order_product_ids")
        .groupBy(*keys)
        .agg(F.min("second").alias("ordered"))
    )
    first_payments = (
        lookup_join(explode_product_ids("pay_product_ids"), first_orders, keys)
        .filter(col("second") >= col("ordered"))
        .groupBy(*keys)
        .agg(F.min("second").alias("paid"))
    )
    return first_orders.join(first_payments, keys, "left").select(
        *keys,
        format_time(col("ordered")).alias("first_order_time"),
        format_time(col("paid")).alias("pay_time"),
        (col("paid") - col("ordered")).alias("delay_seconds"),
    )


def click_successions(actions: DataFrame) -> DataFrame:
    """Count product clicks by `source` (the product) and `target` (the session's next clicked product, or null)."""
    clicks = product_clicks(actions)
    steps = filter_session_actions(clicks).select("session_id", "second", "product_id")
    return (
        with_lead_rows(steps, ["session_id"], hot_session_predicate(clicks))
        .groupBy(
            col("product_id").alias("source"), col("next_1.product_id").alias("target")
        )
        .agg(F.sum("copies").alias("weight"))
    )


def _is_product_transition() -> Column:
    return col("source") != col("target")


def product_importance(actions: DataFrame) -> DataFrame:
    """Compute the PageRank `score` of every clicked product, using click transitions as weighted edges."""
    transitions = materialize(click_successions(actions), "click-successions")
    nodes = transitions.select(col("source").alias("node")).distinct()
    return graphs.pagerank(
        nodes, transitions.filter(_is_product_transition())
    ).withColumnRenamed("node", "product_id")


def product_click_distance(actions: DataFrame) -> DataFrame:
    """Compute each product's hop distance from the most clicked product in the click graph; null if unreachable."""
    transitions = materialize(click_successions(actions), "click-successions")
    click_counts = transitions.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("clicks")
    )
    start_node = click_counts.orderBy(desc("clicks"), "node").limit(1)
    distances = graphs.hop_distances(
        start_node, transitions.filter(_is_product_transition())
    )
    return click_counts.join(distances, "node", "left").select(
        col("node").alias("product_id"), "distance"
    )
