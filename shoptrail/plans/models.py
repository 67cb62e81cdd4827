"""Machine learning jobs over the action and ad click logs."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shoptrail.folders import create_scratch_folder
from shoptrail.functions.times import epoch_seconds
from shoptrail.models.automated_clickers import (
    build_clicker_features,
    get_latest_verdicts,
    score_clickers,
    train_clicker_model,
)
from shoptrail.models.forecast import forecast_day
from shoptrail.models.fraud_scores import build_behaviour_features, add_fraud_scores
from shoptrail.models.payment import score_sessions, train_payment_model
from shoptrail.models.recommendations import recommend_products
from shoptrail.models.segments import segment_users
from shoptrail.operators.clicks import parse_ad_clicks
from shoptrail.plans.common import HOLDOUT_START, read_clicks
from shoptrail.sources.tables import read_actions, read_table


def session_payment_model(
    spark: SparkSession,
    data_dir: str,
    holdout_start: str = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Train and save a session payment classifier, then reload it to score the holdout sessions."""
    actions = read_actions(spark, data_dir)
    users = read_table(spark, data_dir, "user_info")
    path = f"{output or create_scratch_folder(spark, 'model')}/payment_model"
    train_payment_model(actions, users, epoch_seconds(holdout_start)).save(path)
    return score_sessions(
        PipelineModel.load(path), actions, users, epoch_seconds(holdout_start)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Recommend 10 products per user, excluding those the user has already clicked."""
    return recommend_products(
        read_actions(spark, data_dir), epoch_seconds(holdout_start)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the categories they click."""
    return segment_users(read_actions(spark, data_dir))


def ad_click_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-26",
    target_day: str = "2024-03-09",
) -> DataFrame:
    """Forecast hourly ad clicks per area for `target_day` from the preceding days."""
    return forecast_day(
        read_clicks(spark, data_dir),
        date.fromisoformat(first_day),
        date.fromisoformat(target_day),
    )


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ad-clicking user for bot behaviour based on click timing, locations and site activity."""
    blacklist = read_table(spark, data_dir, "ad_blacklist")
    return add_fraud_scores(
        build_behaviour_features(
            read_clicks(spark, data_dir), read_actions(spark, data_dir), blacklist
        )
    )


def automated_clicker_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a bot classifier on manual review labels and score every user in both click topics.

    About 20% of users are marked `held_out`: their `automated` labels are excluded from training and reserved for
    evaluation. The model is saved under `output`, if provided.
    """
    records = read_table(spark, data_dir, "ads_log").union(
        read_table(spark, data_dir, "partner_ads_log")
    )
    features = build_clicker_features(parse_ad_clicks(records))
    labels = get_latest_verdicts(read_table(spark, data_dir, "click_reviews"))
    is_holdout = crc32("user_id") % 5 == 0
    model = train_clicker_model(features, labels.filter(~is_holdout))
    if output:
        model.save(f"{output}/clicker_model")
    return (
        score_clickers(model, features)
        .join(labels, "user_id", "left")
        .withColumn("held_out", is_holdout)
    )
