"""Category analytics over the full action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import baskets, categories, geography
from shoptrail.plans.common import POPULARITY_SQL, category_counts_sql
from shoptrail.sources.tables import read_actions, read_table


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return categories.category_counts(read_actions(spark, data_dir))


CATEGORY_COUNTS_SQL = f"WITH {category_counts_sql()} SELECT * FROM category_counts"


def daily_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per day, with their rank on the previous day."""
    return categories.daily_category_ranking(read_actions(spark, data_dir))


DAILY_CATEGORY_RANKING_SQL = f"""
WITH {category_counts_sql(by="action_date,")}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY action_date ORDER BY {POPULARITY_SQL})::INT AS rank_no,
           dense_rank() OVER (ORDER BY action_date) AS day_no
    FROM category_counts
)
SELECT today.action_date, today.rank_no, today.category_id, today.click_count, today.order_count, today.pay_count,
       earlier.rank_no AS previous_rank
FROM ranked today
LEFT JOIN ranked earlier ON earlier.day_no = today.day_no - 1 AND earlier.category_id = today.category_id
WHERE today.rank_no <= 10
"""


def area_category_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per area and category, with a breakdown by city."""
    return geography.area_category_city_counts(
        read_actions(spark, data_dir), read_table(spark, data_dir, "city_info")
    )


AREA_CATEGORY_CITY_COUNTS_SQL = """
WITH per_city AS (
    SELECT area, click_category_id AS category_id, city_name, count(*) AS clicks
    FROM user_visit_action JOIN city_info USING (city_id)
    WHERE click_category_id <> -1
    GROUP BY ALL
)
SELECT area, category_id, sum(clicks)::BIGINT AS click_count, count(*) AS city_count,
       string_agg(city_name || ':' || clicks, ',' ORDER BY clicks DESC, city_name) AS city_summary
FROM per_city
GROUP BY ALL
"""


def category_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between categories ordered together, with confidence and lift."""
    return baskets.mine_association_rules(
        baskets.distinct_baskets(read_actions(spark, data_dir), "order_category_ids")
    )


CATEGORY_BASKET_RULES_SQL = """
WITH members AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT basket, unnest(string_split(order_category_ids, ',')) AS item
        FROM (SELECT row_number() OVER () AS basket, order_category_ids FROM user_visit_action)
    )
    WHERE item <> ''
), antecedents AS (
    SELECT basket, item AS antecedent, [item] AS items FROM members
    UNION ALL
    SELECT basket, a.item || ',' || b.item, [a.item, b.item]
    FROM members a JOIN members b USING (basket)
    WHERE a.item < b.item
), supports AS (
    SELECT antecedent AS itemset, count(*) AS support FROM antecedents GROUP BY ALL
), rules AS (
    SELECT antecedent, item AS consequent, count(*) AS basket_count,
           (SELECT count(DISTINCT basket) FROM members) AS all_baskets
    FROM antecedents JOIN members USING (basket)
    WHERE NOT list_contains(items, item)
    GROUP BY antecedent, item
)
SELECT antecedent, consequent, basket_count, basket_count / a.support AS confidence,
       confidence / (c.support / all_baskets) AS lift
FROM rules JOIN supports a ON a.itemset = antecedent JOIN supports c ON c.itemset = consequent
WHERE basket_count * 200 >= all_baskets AND basket_count * 4 >= a.support
"""
