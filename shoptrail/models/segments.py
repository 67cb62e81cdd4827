"""Segments of users who click similar categories."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, transform

from shoptrail.concurrency import run_concurrently
from shoptrail.folders import create_scratch_folder
from shoptrail.operators.prefix_sums import with_exclusive_prefix_sum
from shoptrail.operators.sampling import DEFAULT_SEED
from shoptrail.operators.skew import lookup_join
from shoptrail.reuse import materialize
from shoptrail.sources.schemas import NO_ID

# A single start can spend several segments on a handful of unusual users, so the best of a few is kept.
_KMEANS_RUNS = 3


def category_profiles(actions: DataFrame) -> DataFrame:
    """Each user's `click_count` and `profile`, a sparse vector of every category's share of their clicks. Stored."""
    category = col("click_category_id")
    clicks = actions.filter(col("user_id").isNotNull() & (category != NO_ID))
    counts = materialize(clicks.groupBy("user_id", category).count(), "category-clicks")
    places = materialize(
        with_exclusive_prefix_sum(
            counts.select(category).distinct(), [category], lit(1), "place"
        ),
        "places",
    )
    entries = sort_array(collect_list(struct("place", "count")))
    click_count = F.sum("count")
    # The stored form of a sparse vector: a tag, the size, the indices and the values. SQL cannot make one otherwise.
    shares = transform(entries["count"], lambda count: count / click_count)
    stored_vector = struct(lit(0), lit(places.count()), entries["place"], shares)
    profiles = (
        lookup_join(counts, places, "click_category_id")
        .groupBy("user_id")
        .agg(
            click_count.alias("click_count"),
            stored_vector.cast(VectorUDT.sqlType().simpleString()).alias("profile"),
        )
    )
    path = f"{create_scratch_folder(actions.sparkSession, 'category-profiles')}/rows"
    profiles.write.parquet(path)
    return actions.sparkSession.read.schema(
        profiles.drop("profile").schema.add("profile", VectorUDT())
    ).parquet(path)


def segment_users(
    actions: DataFrame, segments: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the `category_profiles` by k-means and give each user a `segment_no` from 0."""
    profiles = category_profiles(actions)
    if profiles.isEmpty():
        return profiles.select("user_id", "click_count", lit(0).alias("segment_no"))
    # The solver that works in blocks fails when there are fewer different profiles than segments.
    kmeans = KMeans(
        k=segments,
        maxIter=50,
        tol=1e-3,
        solver="row",
        featuresCol="profile",
        predictionCol="segment_no",
    )
    fits = [
        partial(kmeans.copy().setSeed(seed + start).fit, profiles)
        for start in range(_KMEANS_RUNS)
    ]
    model = min(
        run_concurrently(actions.sparkSession, *fits),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    return model.transform(profiles).select("user_id", "click_count", "segment_no")
