"""Geographic breakdowns of category and product clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    map_from_arrays,
    sort_array,
    struct,
    transform,
)

from shoptrail.operators.ranking import descending_key, top_k
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timelines import deduplicate_with_counts
from shoptrail.sources.schemas import NO_ID


def city_counts(
    df: DataFrame, group_keys: Sequence[str], city_column: str = "city_name"
) -> DataFrame:
    """Count clicks by city within each group. Only one entry per city is collected, regardless of the group's size.

    Returns `click_count`, `city_count`, the map `city_clicks` and the string `city_summary` (`name:count,...` sorted
    by count descending, then name).
    """
    entries = sort_array(
        collect_list(struct(-col("copies"), col(city_column).alias("city"), "copies"))
    )
    summary = transform(
        "entries", lambda entry: concat_ws(":", entry["city"], entry["copies"])
    )
    return (
        deduplicate_with_counts(
            df.select(
                *group_keys,
                city_column,
                *(["copies"] if "copies" in df.columns else []),
            )
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("click_count"),
            count("*").alias("city_count"),
            entries.alias("entries"),
        )
        .withColumn("city_clicks", map_from_arrays("entries.city", "entries.copies"))
        .withColumn("city_summary", array_join(summary, ","))
        .drop("entries")
    )


def _clicks_with_location(
    actions: DataFrame, cities: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    clicks = actions.filter(col(id_column) != NO_ID).select(
        "city_id", col(id_column).alias(output_column)
    )
    return lookup_join(clicks, cities, "city_id").select(
        "area", output_column, "city_name"
    )


def area_category_city_counts(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count clicks per area and category, broken down by city. Clicks from unknown cities are excluded."""
    clicks = _clicks_with_location(actions, cities, "click_category_id", "category_id")
    return city_counts(clicks, ["area", "category_id"]).drop("city_clicks")


def area_top_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` most clicked products per area, with their names and a breakdown by city.

    The breakdown is computed only for the top products. If a product has several names, the first in sort order is used.
    """
    keys = ["area", "product_id"]
    per_city = deduplicate_with_counts(
        _clicks_with_location(actions, cities, "click_product_id", "product_id")
    )
    totals = per_city.groupBy(*keys).agg(F.sum("copies").alias("clicks"))
    top_products = top_k(
        totals, k, [descending_key("clicks"), "product_id"], per=["area"]
    )
    product_names = products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    return (
        city_counts(per_city.join(top_products, keys), [*keys, "rank_no"])
        .join(product_names, "product_id", "left")
        .select(
            "area",
            "rank_no",
            "product_id",
            "product_name",
            "click_count",
            "city_summary",
        )
    )
