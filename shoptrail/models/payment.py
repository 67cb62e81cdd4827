"""Predict, at a session's first action, whether the session will contain a payment."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pmod, struct

from shoptrail.functions.times import floor_div
from shoptrail.operators.actions import filter_session_actions
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timelines import deduplicate_with_counts
from shoptrail.reuse import materialize

_FEATURES = [
    "hour",
    "quarter_of_day",
    "page_id",
    "city_id",
    "gender",
    "professional",
    "age_5",
    "age_10",
]


def _first_action_per_session(session_actions: DataFrame) -> DataFrame:
    first_action = F.min(struct("second", "page_id", "city_id", "user_id")).alias(
        "first"
    )
    has_payment = bool_or(col("pay_product_ids").isNotNull()).alias("paid")
    return (
        session_actions.groupBy("session_id")
        .agg(first_action, has_payment)
        .select("session_id", "paid", "first.*")
    )


def _with_features(
    first_actions: DataFrame, users: DataFrame, actions: DataFrame
) -> DataFrame:
    profile = F.max(struct("age", "professional", "gender")).alias("profile")
    profiles = users.groupBy("user_id").agg(profile).select("user_id", "profile.*")
    hour = pmod(floor_div(col("second"), 3_600), lit(24))
    derived_features = {
        "hour": hour,
        "quarter_of_day": floor_div(hour, 6),
        "age_5": floor_div(col("age").cast("long"), 5),
        "age_10": floor_div(col("age").cast("long"), 10),
    }
    return lookup_join(
        first_actions, profiles, "user_id", "left", skewed_like=actions
    ).withColumns(derived_features)


def train_payment_model(
    actions: DataFrame, users: DataFrame, before_second: int
) -> PipelineModel:
    """Fit a logistic regression on the first action's time, page and city and the user's profile.

    Only actions before `before_second` are used. Sessions with the same features and label are aggregated into one
    weighted example, so the cost of each training iteration does not grow with traffic.
    """
    first_actions = _first_action_per_session(
        filter_session_actions(actions).filter(col("second") < before_second)
    )
    examples = _with_features(first_actions, users, actions).select(
        *_FEATURES, col("paid").cast("double").alias("label")
    )
    # Add one placeholder example per class so the fit is defined even if a class is missing from the log.
    placeholders = actions.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=2**14,
    )
    regression = LogisticRegression(
        weightCol="copies", regParam=0.005, standardization=False, maxIter=30, tol=1e-3
    )
    weighted_examples = deduplicate_with_counts(
        examples.unionByName(placeholders, allowMissingColumns=True)
    )
    return Pipeline(stages=[hasher, regression]).fit(
        materialize(weighted_examples, "payment-examples")
    )


def score_sessions(
    model: PipelineModel, actions: DataFrame, users: DataFrame, from_second: int
) -> DataFrame:
    """Return `pay_probability` and the actual outcome `paid` for each session starting at or after `from_second`."""
    first_actions = _first_action_per_session(filter_session_actions(actions)).filter(
        col("second") >= from_second
    )
    predictions = model.transform(_with_features(first_actions, users, actions))
    return predictions.select(
        "session_id",
        "paid",
        vector_to_array(col("probability"))[1].alias("pay_probability"),
    )
