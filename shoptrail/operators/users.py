"""User analytics: cohort retention, visits, linked accounts and activity summaries."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    struct,
    when,
)

from shoptrail.functions.counts import total
from shoptrail.functions.text import exact_long
from shoptrail.functions.times import (
    SECOND_MS,
    epoch_ms_to_date,
    parse_action_time,
    format_time,
)
from shoptrail.operators.actions import (
    ACTION_KINDS,
    classify_action,
    filter_timed_actions,
)
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timelines import aggregate_gap_buckets, sessionize_by_gap
from shoptrail.reuse import materialize

VISIT_GAP_SECONDS = 30 * 60


def user_retention(actions: DataFrame) -> DataFrame:
    """Compute the count and share of users first seen on `cohort_day` who were active `day_offset` days later."""
    day = epoch_ms_to_date(col("second") * SECOND_MS).alias("day")
    active_days = (
        filter_timed_actions(actions, "user_id").select("user_id", day).distinct()
    )
    return (
        active_days.withColumn(
            "cohort", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            col("cohort").cast("string").alias("cohort_day"),
            datediff("day", "cohort").alias("day_offset"),
        )
        .agg(count("*").alias("user_count"))
        .withColumn(
            "cohort_size", F.max("user_count").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("user_count") / col("cohort_size"))
    )


def user_gap_visits(
    actions: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Split each user's actions into visits at gaps over `gap_seconds`, counting distinct sessions per visit."""
    buckets = aggregate_gap_buckets(
        filter_timed_actions(actions, "user_id"),
        "user_id",
        "second",
        "session_id",
        gap_seconds,
    )
    return sessionize_by_gap(
        materialize(buckets, "visit-cells"), "user_id", "session_id", gap_seconds
    ).select(
        "user_id",
        col("run_no").alias("visit_no"),
        format_time(col("first")).alias("start_time"),
        format_time(col("last")).alias("end_time"),
        col("row_count").alias("step_length"),
        col("item_count").alias("session_count"),
    )


def linked_accounts(actions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Group users into connected components by shared sessions, and count the blacklisted users in each group.

    Users are linked only to the session's minimum user ID, so a session adds at most one edge per user.
    """
    session_users = materialize(
        actions.select("session_id", "user_id").dropna().distinct(), "session-users"
    )
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("source"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = lookup_join(session_users, shared_sessions, "session_id").select(
        "source", col("user_id").alias("target")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    blacklisted = blacklist.select(
        exact_long(col("user_id")).alias("user_id"), lit(True).alias("listed")
    ).distinct()
    members = materialize(
        session_users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(blacklisted, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id")),
        "group-members",
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_size"),
        count("listed").alias("listed_count"),
    )
    return lookup_join(members, groups, "component").select(
        "user_id", "group_id", "group_size", "listed_count"
    )


def user_activity(
    actions: DataFrame, users: DataFrame, clicks: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Summarise browsing, purchase and ad-click activity for each user with a profile or an action.

    Actions are counted along three dimensions in one pass: day, session, and kind or clicked category. Partial
    aggregation before the shuffle limits skew from crawlers. All sources are then unioned and aggregated once.
    """
    second, kind = col("second"), col("kind")
    day = epoch_ms_to_date(second * SECOND_MS)
    category = when(kind == "click", col("click_category_id"))
    facet = col("facet")
    facet_counts = (
        classify_action(actions.filter(col("user_id").isNotNull()))
        .withColumn("second", parse_action_time(col("action_time")))
        .withColumn("facet", explode(lit(["day", "session", "kind"])))
        .groupBy(
            "user_id",
            when(facet == "day", day).alias("day"),
            when(facet == "session", col("session_id")).alias("session_id"),
            when(facet == "kind", kind).alias("kind"),
            when(facet == "kind", category).alias("category"),
        )
        .agg(
            F.min(second).alias("first"),
            F.max(second).alias("last"),
            count("*").alias("actions"),
        )
    )
    numeric_id = exact_long(col("user_id")).alias("user_id")
    sources = [
        facet_counts,
        users.select("user_id", lit(1).alias("profiles")),
        clicks.select(numeric_id, lit(1).alias("ad_click")),
        blacklist.select(numeric_id, lit(1).alias("listings")),
    ]
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("actions"), "category")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy("user_id")
        .agg(
            (count("profiles") > 0).alias("has_profile"),
            format_time(F.min("first")).alias("first_seen"),
            format_time(F.max("last")).alias("last_seen"),
            count("day").alias("active_days"),
            count("session_id").alias("session_count"),
            *(
                total("actions", kind == name).alias(f"{name}_count")
                for name in ACTION_KINDS
            ),
            F.min(category_sort_key)["category"].alias("top_category_id"),
            count("ad_click").alias("ad_clicks"),
            (count("listings") > 0).alias("was_listed"),
            (count("actions") > 0).alias("acts"),
        )
        .filter(col("user_id").isNotNull() & (col("has_profile") | col("acts")))
        .drop("acts")
    )
