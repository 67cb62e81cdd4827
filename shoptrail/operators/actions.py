"""Row-level validation and classification of the action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    lit,
    raise_error,
    when,
)

from shoptrail.functions.times import floor_to_multiple, parse_action_time, format_time
from shoptrail.operators.skew import detect_hot_keys, lookup_join
from shoptrail.operators.timelines import deduplicate_with_counts
from shoptrail.sources.schemas import NO_ID

ACTION_KINDS = ("click", "order", "pay")


def filter_timed_actions(actions: DataFrame, *required_columns: str) -> DataFrame:
    """Keep actions with a valid time and no nulls in `required_columns`, adding the parsed time as `second`."""
    for name in required_columns:
        actions = actions.filter(col(name).isNotNull())
    # The generator blocks predicate pushdown, so the time is not parsed a second time for the filter.
    second = explode(array(parse_action_time(col("action_time"))))
    return actions.withColumn("second", second).filter(col("second").isNotNull())


def filter_session_actions(actions: DataFrame) -> DataFrame:
    """Keep actions that can be assigned to a session: those with a session id and a valid time."""
    return filter_timed_actions(actions, "session_id")


def hot_session_predicate(actions: DataFrame) -> Column | None:
    """Return a predicate matching sessions too large for one task, or None if there are none."""
    return detect_hot_keys(actions.filter(col("session_id").isNotNull()), "session_id")


def session_rejection_reason() -> Column:
    """Return why an action cannot be assigned to a session (`no_session` or `bad_time`), or null if it can."""
    has_invalid_time = parse_action_time(col("action_time")).isNull()
    return when(col("session_id").isNull(), "no_session").when(
        has_invalid_time, "bad_time"
    )


def get_sessionless_actions(actions: DataFrame) -> DataFrame:
    """Return the actions rejected by `filter_session_actions`, unchanged, with the reason in `verdict`."""
    return actions.withColumn("verdict", session_rejection_reason()).filter(
        col("verdict").isNotNull()
    )


def validate_actions(
    actions: DataFrame, users: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the first `verdict` that applies: `no_session`, `bad_time`, `no_user`, `unknown_user` or `ok`.

    With `strict`, an invalid time fails the job instead.
    """
    known_users = users.select("user_id").distinct().withColumn("_known", lit(True))
    user_verdict = (
        when(col("user_id").isNull(), "no_user")
        .when(col("_known"), "ok")
        .otherwise("unknown_user")
    )
    verdict = coalesce(session_rejection_reason(), user_verdict)
    if strict:
        error = raise_error(format_string("invalid action_time: %s", "action_time"))
        verdict = when(parse_action_time(col("action_time")).isNull(), error).otherwise(
            verdict
        )
    return lookup_join(actions, known_users, "user_id", "left").select(
        *actions.columns, verdict.alias("verdict")
    )


def count_validation_results(validated_actions: DataFrame) -> DataFrame:
    """Count total and distinct rows per `action_date` and `verdict`."""
    return (
        deduplicate_with_counts(validated_actions)
        .groupBy("action_date", "verdict")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_count"))
    )


def classify_action(actions: DataFrame) -> DataFrame:
    """Add `kind`: the first of `click`, `order` and `pay` for which the action has category ids, else `other`."""
    kind = (
        when(col("click_category_id") != NO_ID, "click")
        .when(col("order_category_ids").isNotNull(), "order")
        .when(col("pay_category_ids").isNotNull(), "pay")
        .otherwise("other")
    )
    return actions.withColumn("kind", kind)


def count_hourly_actions_by_kind(actions: DataFrame) -> DataFrame:
    """Count actions of each kind per hour. Actions with an invalid time are grouped under a null hour."""
    counts = {
        f"{kind}_count": count_if(col("kind") == kind)
        for kind in (*ACTION_KINDS, "other")
    }
    return (
        classify_action(actions)
        .select("kind", parse_action_time(col("action_time")).alias("second"))
        .groupBy(floor_to_multiple(col("second"), 3_600).alias("hour"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(format_time(col("hour"), "hour").alias("action_hour"), *counts)
    )
