"""Product analytics: clicks by area, conversion, co-occurrence and click graph metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators import baskets, geography, products, sketches
from shoptrail.plans.common import timed_sql
from shoptrail.sources.tables import read_actions, read_table


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked products per area, with their names and a breakdown by city."""
    cities = read_table(spark, data_dir, "city_info")
    catalog = read_table(spark, data_dir, "product_info")
    return geography.area_top_products(read_actions(spark, data_dir), cities, catalog)


AREA_TOP_PRODUCTS_SQL = """
WITH per_city AS (
    SELECT area, click_product_id AS product_id, city_name, count(*) AS clicks
    FROM user_visit_action JOIN city_info USING (city_id)
    WHERE click_product_id <> -1
    GROUP BY ALL
), per_area AS (
    SELECT area, product_id, sum(clicks)::BIGINT AS click_count,
           string_agg(city_name || ':' || clicks, ',' ORDER BY clicks DESC, city_name) AS city_summary
    FROM per_city
    GROUP BY ALL
)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id)::INT AS rank_no,
       product_id, product_name, click_count, city_summary
FROM per_area
LEFT JOIN (SELECT product_id, min(product_name) AS product_name FROM product_info GROUP BY ALL) USING (product_id)
QUALIFY rank_no <= 3
"""


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per product, with conversion rates and the seller label."""
    return products.product_conversion(
        read_actions(spark, data_dir), read_table(spark, data_dir, "product_info")
    )


PRODUCT_CONVERSION_SQL = """
WITH mentions (kind, product_id) AS (
    SELECT 'click', click_product_id::VARCHAR FROM user_visit_action WHERE click_product_id <> -1
    UNION ALL SELECT 'order', unnest(string_split(order_product_ids, ',')) FROM user_visit_action
    UNION ALL SELECT 'pay', unnest(string_split(pay_product_ids, ',')) FROM user_visit_action
), sellers AS (
    SELECT product_id::VARCHAR AS product_id, min(extend_info) AS extend_info FROM product_info GROUP BY ALL
)
SELECT product_id, extend_info, count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
       order_count / nullif(click_count, 0) AS order_rate, pay_count / nullif(order_count, 0) AS pay_rate
FROM mentions LEFT JOIN sellers USING (product_id)
WHERE product_id <> ''
GROUP BY product_id, extend_info
"""


def order_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from first order to payment per user and product, or null if unpaid."""
    return products.order_payment_delay(read_actions(spark, data_dir))


ORDER_PAYMENT_DELAY_SQL = f"""
WITH {timed_sql(required="user_id")}, first_orders AS (
    SELECT user_id, product_id, min(action_time) AS first_order_time, min(sec) AS ordered
    FROM (SELECT *, unnest(string_split(order_product_ids, ',')) AS product_id FROM timed)
    WHERE product_id <> ''
    GROUP BY ALL
), payments AS (
    SELECT user_id, action_time, sec, unnest(string_split(pay_product_ids, ',')) AS product_id FROM timed
)
SELECT o.user_id, o.product_id, first_order_time, min(action_time) AS pay_time, min(sec - ordered) AS delay_seconds
FROM first_orders o
LEFT JOIN payments p ON p.user_id = o.user_id AND p.product_id = o.product_id AND sec >= ordered
GROUP BY ALL
"""


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most frequently ordered together with each product."""
    top_pairs = baskets.top_cooccurring_items(
        baskets.distinct_baskets(read_actions(spark, data_dir), "order_product_ids")
    )
    return top_pairs.select(
        col("anchor").alias("product_id"),
        "rank_no",
        col("partner").alias("other_id"),
        "basket_count",
    )


PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH members AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT basket, unnest(string_split(order_product_ids, ',')) AS item
        FROM (SELECT row_number() OVER () AS basket, order_product_ids FROM user_visit_action)
    )
    WHERE item <> ''
), together AS (
    SELECT a.item AS product_id, b.item AS other_id, count(*) AS basket_count
    FROM members a JOIN members b USING (basket)
    WHERE a.item <> b.item
    GROUP BY ALL
    HAVING basket_count >= 2
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY basket_count DESC, other_id)::INT AS rank_no,
       other_id, basket_count
FROM together
QUALIFY rank_no <= 5
"""


def product_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their long-run visit probability in the click transition graph."""
    return products.product_importance(read_actions(spark, data_dir))


def product_click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's hop distance from the most clicked product in the click transition graph."""
    return products.product_click_distance(read_actions(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products with roughly 0.15% or more of all product clicks), with approximate counts."""
    return sketches.heavy_hitter_products(read_actions(spark, data_dir))
