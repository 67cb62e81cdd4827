"""Recommend products that a user has not clicked yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct

from shoptrail.operators.actions import filter_timed_actions
from shoptrail.operators.prefix_sums import with_exclusive_prefix_sum
from shoptrail.operators.products import product_clicks
from shoptrail.operators.ranking import descending_key, top_k
from shoptrail.operators.skew import lookup_join
from shoptrail.reuse import materialize

_POSITIONS_PER_ROW = 1_000


def recommend_products(
    actions: DataFrame, before_second: int, k: int = 10
) -> DataFrame:
    """Recommend up to `k` unseen products to each user with a product click before `before_second`.

    Each product is assigned the category under which most of its users clicked it. The score is the user's category
    affinity (the category's share of their clicked products) times the product's share of the category's users.
    Products in categories the user has never clicked rank last, with a score of -1 divided by their user count.

    The ranking is exact without a cross join of users and products. With each category sorted by popularity, a user's
    top `k` unseen products are among its first `k + n`, where `n` is the number they have clicked in that category.
    """
    clicks = filter_timed_actions(product_clicks(actions), "user_id").filter(
        col("second") < before_second
    )
    interactions = materialize(
        clicks.groupBy("user_id", "product_id").agg(
            F.max("click_category_id").alias("category")
        ),
        "seen-products",
    )
    catalog = materialize(_build_product_catalog(interactions), "clicked-products")

    def rank_unseen(candidates: DataFrame) -> DataFrame:
        unseen = candidates.join(interactions, ["user_id", "product_id"], "left_anti")
        ranked = top_k(
            unseen, k, [descending_key("score"), "product_id"], per=["user_id"]
        )
        return ranked.select("user_id", "rank_no", "product_id", "score")

    affinity = col("count") / F.sum("count").over(Window.partitionBy("user_id"))
    category_counts = (
        lookup_join(interactions.drop("category"), catalog, "product_id")
        .groupBy("user_id", "category")
        .count()
    )
    category_candidates = _generate_candidates(
        category_counts.withColumn("taste", affinity), catalog, k
    )
    score = col("taste") * col("users") / col("shelf_users")
    personalized = materialize(
        rank_unseen(
            category_candidates.select("user_id", "product_id", score.alias("score"))
        ),
        "picks",
    )

    # For users with fewer than k recommendations, fall back to global popularity by treating the catalog as one category.
    complete_users = personalized.filter(col("rank_no") == k).select("user_id")
    single_category = {"category": lit(0)}
    fallback_users = (
        interactions.groupBy("user_id")
        .count()
        .join(complete_users, "user_id", "left_anti")
    )
    fallback_candidates = (
        _generate_candidates(
            fallback_users.withColumns(single_category),
            catalog.withColumns(single_category),
            k,
        )
        .select("user_id", "product_id", (-1 / col("users")).alias("score"))
        .unionByName(
            personalized.join(complete_users, "user_id", "left_anti").drop("rank_no")
        )
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    return personalized.join(complete_users, "user_id", "left_semi").unionByName(
        rank_unseen(fallback_candidates)
    )


def _build_product_catalog(interactions: DataFrame) -> DataFrame:
    """Return each product's distinct user count (`users`) and the `category` under which most users clicked it."""
    top_category = F.max(struct("count", "category"))["category"]
    per_category = interactions.groupBy("product_id", "category").count()
    return per_category.groupBy("product_id").agg(
        F.sum("count").alias("users"), top_category.alias("category")
    )


def _generate_candidates(
    user_categories: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Join each row of `user_categories` to the `count + k` most popular products in its `category`."""
    sort_keys = ["category", descending_key("users"), "product_id"]
    ranked_catalog = materialize(
        with_exclusive_prefix_sum(catalog, sort_keys, lit(1), "position"), "shelves"
    )
    category_ranges = ranked_catalog.groupBy("category").agg(
        F.min("position").alias("front"),
        F.max("position").alias("back"),
        F.sum("users").alias("shelf_users"),
    )
    last_position = least(col("front") + col("count") + k - 1, "back")
    chunk_start = col("first")
    chunks = (
        lookup_join(
            materialize(user_categories, "visitors"), category_ranges, "category"
        )
        .withColumn(
            "first", explode(sequence("front", last_position, lit(_POSITIONS_PER_ROW)))
        )
        .repartition("user_id", "first")
    )
    positions = explode(
        sequence(
            chunk_start, least(chunk_start + _POSITIONS_PER_ROW - 1, last_position)
        )
    )
    return lookup_join(
        chunks.withColumn("position", positions),
        ranked_catalog.drop("category"),
        "position",
    )
