"""Detect ad-clicking bots using staff reviews as labels, even when their click volume looks human.

Bot signals include regular click intervals, bursts, off-peak activity, low ad diversity and near-simultaneous clicks
from different areas. The features quantify each signal per user, and a random forest combines them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log,
    lower,
    max_by,
    pmod,
    struct,
    when,
)

from shoptrail.functions.times import SECOND_MS, floor_div
from shoptrail.operators.skew import detect_hot_keys, lookup_join
from shoptrail.operators.timelines import with_lead_rows
from shoptrail.reuse import materialize

FEATURE_COLUMNS = [
    "click_count",
    "steady_share",
    "burst_share",
    "browsing_share",
    "area_hop_share",
    "hour_rarity",
    "same_ad_chance",
    "peak_ad_day_clicks",
]

_HOUR_SECONDS = 3_600
_BURST_SECONDS = 2
_BROWSING_SECONDS = 600
_STEADY_RATIO = 0.8
# Pseudocount of normal observations added to each share's denominator, since a few clicks are weak evidence.
_SMOOTHING_COUNT = 3


def build_clicker_features(clicks: DataFrame) -> DataFrame:
    """Return one row of `FEATURE_COLUMNS` per user with clicks. Redelivered clicks are deduplicated.

    - `steady_share`: share of click intervals within 20% of the next interval
    - `burst_share`: share of intervals of at most two seconds
    - `browsing_share`: share of intervals over two seconds and up to ten minutes
    - `area_hop_share`: among intervals of at most an hour, the share in which the area changes
    - `hour_rarity`: mean `-ln(share)` over the user's clicks, where `share` is that hour of day's share of all traffic
    - `same_ad_chance`: probability that two of the user's clicks are on the same ad
    - `peak_ad_day_clicks`: maximum clicks on one ad in one day
    """
    deduplicated = clicks.select(
        "user_id", "ts", "click_day", lower("area").alias("area"), "ads_id"
    ).distinct()
    events = materialize(
        deduplicated.withColumn("second", floor_div(col("ts"), SECOND_MS)), "clicks"
    )
    features = (
        _click_interval_features(events)
        .join(_hour_rarity_features(events), "user_id")
        .join(_ad_choice_features(events), "user_id")
    )
    return materialize(features.select("user_id", *FEATURE_COLUMNS), "habits")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return an `automated` flag for each user from their latest conclusive review."""
    conclusive_reviews = reviews.filter(col("verdict").isin("automated", "human"))
    latest_verdict = max_by("verdict", struct("reviewed_at", "review_id"))
    return conclusive_reviews.groupBy("user_id").agg(
        (latest_verdict == "automated").alias("automated")
    )


def train_clicker_model(
    features: DataFrame, verdicts: DataFrame, seed: int = 0
) -> PipelineModel:
    """Fit a random forest on the output of `build_clicker_features` for all users labelled by `get_latest_verdicts`."""
    examples = features.join(verdicts, "user_id").select(
        *FEATURE_COLUMNS, col("automated").cast("double").alias("label")
    )
    # Add one placeholder example per class so the fit is defined even if a class is missing from the reviews.
    placeholders = features.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    forest = RandomForestClassifier(
        numTrees=60, maxDepth=7, minInstancesPerNode=3, seed=seed
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
            forest,
        ]
    )
    return pipeline.fit(
        materialize(
            examples.unionByName(placeholders, allowMissingColumns=True).fillna(0),
            "reviewed",
        )
    )


def score_clickers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `automated_score` (0 to 1) to the output of `build_clicker_features`.

    The score is the probability that a review would label the user a bot. Staff review suspicious users, so this
    selection bias makes it an overestimate for the overall population.
    """
    score = vector_to_array(col("probability"))[1].alias("automated_score")
    return model.transform(features).select("user_id", score, *FEATURE_COLUMNS)


def _click_interval_features(clicks: DataFrame) -> DataFrame:
    with_leads = with_lead_rows(
        clicks.select("user_id", "second", "area"),
        ["user_id"],
        detect_hot_keys(clicks, "user_id"),
        ahead=2,
    )
    interval = col("next_1.second") - col("second")
    next_interval = col("next_2.second") - col("next_1.second")
    is_steady = (interval > _STEADY_RATIO * next_interval) & (
        next_interval > _STEADY_RATIO * interval
    )
    within_hour = interval <= _HOUR_SECONDS
    return with_leads.groupBy("user_id").agg(
        F.sum("copies").alias("click_count"),
        _share(is_steady, next_interval.isNotNull()).alias("steady_share"),
        _share(interval <= _BURST_SECONDS, interval.isNotNull()).alias("burst_share"),
        _share(
            interval.between(_BURST_SECONDS + 1, _BROWSING_SECONDS),
            interval.isNotNull(),
        ).alias("browsing_share"),
        _share(within_hour & (col("area") != col("next_1.area")), within_hour).alias(
            "area_hop_share"
        ),
    )


def _share(numerator_filter: Column, denominator_filter: Column) -> Column:
    numerator, denominator = (
        F.sum(when(condition, col("copies")).otherwise(0))
        for condition in (numerator_filter, denominator_filter)
    )
    return numerator / (denominator + _SMOOTHING_COUNT)


def _hour_rarity_features(clicks: DataFrame) -> DataFrame:
    hour = pmod(floor_div(col("second"), _HOUR_SECONDS), lit(24)).alias("hour")
    rarity_by_hour = clicks.groupBy(hour).agg(
        log(clicks.count() / count("*")).alias("rarity")
    )
    with_rarity = lookup_join(
        clicks.select("user_id", hour), materialize(rarity_by_hour, "hours"), "hour"
    )
    return with_rarity.groupBy("user_id").agg(avg("rarity").alias("hour_rarity"))


def _ad_choice_features(clicks: DataFrame) -> DataFrame:
    click_count = col("clicks").cast("double")
    pair_count = F.sum(click_count) * (F.sum(click_count) - 1 + _SMOOTHING_COUNT)
    return (
        clicks.groupBy("user_id", "ads_id", "click_day")
        .count()
        .groupBy("user_id", "ads_id")
        .agg(F.sum("count").alias("clicks"), F.max("count").alias("peak"))
        .groupBy("user_id")
        .agg(
            (F.sum(click_count * (click_count - 1)) / pair_count).alias(
                "same_ad_chance"
            ),
            F.max("peak").alias("peak_ad_day_clicks"),
        )
    )
