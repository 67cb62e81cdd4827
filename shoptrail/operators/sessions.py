"""Session aggregations. A session is all valid actions sharing a session id, regardless of user, date or inactivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    nullif,
    repeat,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from shoptrail.functions.counts import age_band, row_weight, percent_1dp
from shoptrail.functions.times import duration_ms, floor_to_multiple, format_time
from shoptrail.operators.actions import filter_session_actions, filter_timed_actions
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timelines import deduplicate_with_counts
from shoptrail.sources.schemas import NO_ID

# Inclusive upper bounds for classifying a session as short (by duration) or shallow (by step count).
SHORT_SESSION_MAX_MS = 10_000
SHALLOW_SESSION_MAX_STEPS = 5

DETAIL_LIST_COLUMNS = (
    "search_keywords",
    "click_product_ids",
    "order_product_ids",
    "pay_product_ids",
)


def summary_merge_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial session summaries."""
    return [
        F.min("start_second").alias("start_second"),
        F.max("end_second").alias("end_second"),
        F.sum("step_length").alias("step_length"),
    ]


def to_partial_summaries(timed_actions: DataFrame) -> DataFrame:
    """Convert each timestamped action to a partial session summary covering only that action."""
    second = col("second")
    return timed_actions.withColumns(
        {
            "start_second": second,
            "end_second": second,
            "step_length": row_weight(timed_actions),
        }
    )


def session_summaries(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `start_second`, `end_second` and `step_length`, grouped by session and the `by` columns."""
    return (
        to_partial_summaries(filter_session_actions(actions))
        .groupBy(*by, "session_id")
        .agg(*summary_merge_aggs())
    )


def visit_length() -> Column:
    """Return the session duration in milliseconds, computed from the summary columns."""
    return duration_ms(col("start_second"), col("end_second"))


def metric_columns() -> list[Column]:
    """Return the output columns of a session summary: `start_time`, `step_length` and `visit_length`."""
    start_time = format_time(col("start_second")).alias("start_time")
    return [start_time, col("step_length"), visit_length().alias("visit_length")]


def session_metrics(actions: DataFrame) -> DataFrame:
    """Compute the start time, depth and duration of each session."""
    return session_summaries(actions).select("session_id", *metric_columns())


def session_details(actions: DataFrame, hot: Column | None) -> DataFrame:
    """Return session metrics with comma-separated lists of keywords and clicked, ordered and paid products.

    Lists are sorted by time, then lexicographically, and are never truncated. Lists for `hot` sessions are
    pre-aggregated per minute across tasks, so the final aggregation only concatenates the partial strings. For
    lists that exceed the 2 GB limit on a single value, use `session_details_by_minute`.
    """
    steps = _detail_steps(actions)
    if hot is None:
        partials = to_partial_summaries(steps)
    else:
        hot_partials = _aggregate_details_by_minute(steps.filter(hot)).withColumn(
            "copies", lit(1)
        )
        partials = to_partial_summaries(steps.filter(~hot)).unionByName(hot_partials)
    list_columns = [
        coalesce(column, lit("")).alias(column) for column in DETAIL_LIST_COLUMNS
    ]
    return _merge_partial_details(partials).select(
        "session_id", *metric_columns(), *list_columns
    )


def session_details_by_minute(actions: DataFrame) -> DataFrame:
    """Return `session_details` with one row per session and minute. A list is null if it has no values in that minute."""
    return _aggregate_details_by_minute(_detail_steps(actions)).select(
        "session_id", *metric_columns(), *DETAIL_LIST_COLUMNS
    )


def _detail_steps(actions: DataFrame) -> DataFrame:
    return filter_session_actions(actions).select(
        "session_id",
        "second",
        col("search_keyword").alias("search_keywords"),
        nullif("click_product_id", lit(NO_ID))
        .cast("string")
        .alias("click_product_ids"),
        "order_product_ids",
        "pay_product_ids",
        row_weight(actions),
    )


def _aggregate_details_by_minute(steps: DataFrame) -> DataFrame:
    return _merge_partial_details(
        to_partial_summaries(deduplicate_with_counts(steps)),
        floor_to_multiple(col("second"), 60).alias("second"),
    )


def _merge_partial_details(partials: DataFrame, *extra_keys: Column) -> DataFrame:
    """Merge partial details, concatenating list values in order, each repeated `copies` times. Empty lists stay null."""

    def concat_ordered(column: str) -> Column:
        entry = struct(
            "start_second",
            concat(lit(","), column).alias("text"),
            col("copies").cast("int").alias("copies"),
        )
        sorted_entries = sort_array(collect_list(when(col(column).isNotNull(), entry)))
        fragments = transform(sorted_entries, lambda x: repeat(x["text"], x["copies"]))
        return when(count(column) > 0, substr(array_join(fragments, ""), lit(2))).alias(
            column
        )

    return partials.groupBy("session_id", *extra_keys).agg(
        *summary_merge_aggs(), *map(concat_ordered, DETAIL_LIST_COLUMNS)
    )


def bucket_count_aggs(
    max_ms: int = SHORT_SESSION_MAX_MS, max_steps: int = SHALLOW_SESSION_MAX_STEPS
) -> list[Column]:
    """Return the aggregate expressions that count total, short and shallow sessions from summaries."""
    return [
        count("*").alias("session_count"),
        count_if(visit_length() <= max_ms).alias("short_count"),
        count_if(col("step_length") <= max_steps).alias("shallow_count"),
    ]


def session_bucket_counts(
    summaries: DataFrame,
    max_ms: int = SHORT_SESSION_MAX_MS,
    max_steps: int = SHALLOW_SESSION_MAX_STEPS,
) -> DataFrame:
    """Return one row with the total, short, long, shallow and deep session counts."""
    session_count = col("session_count")
    return summaries.agg(*bucket_count_aggs(max_ms, max_steps)).select(
        session_count,
        "short_count",
        (session_count - col("short_count")).alias("long_count"),
        "shallow_count",
        (session_count - col("shallow_count")).alias("deep_count"),
    )


def session_stats(
    summaries: DataFrame,
    max_ms: int = SHORT_SESSION_MAX_MS,
    max_steps: int = SHALLOW_SESSION_MAX_STEPS,
) -> DataFrame:
    """Return one row with the session count and short, long, shallow and deep percentages (all 0 for empty input)."""
    percentages = [
        percent_1dp(col(f"{bucket}_count"), col("session_count")).alias(f"{bucket}_pct")
        for bucket in ("short", "long", "shallow", "deep")
    ]
    return session_bucket_counts(summaries, max_ms, max_steps).select(
        "session_count", *percentages
    )


def count_by_label(df: DataFrame, labels: Column, by: Sequence[str] = ()) -> DataFrame:
    """Explode the `labels` array and count the occurrences of each label per `by` group."""
    exploded = df.select(*by, explode(labels).alias("label"))
    return exploded.groupBy(*by, "label").agg(count("*").alias("label_count"))


def session_label_counts(summaries: DataFrame) -> DataFrame:
    """Count sessions per start day: in total, by duration bucket and by depth bucket."""
    # Downstream consumers of the histogram depend on these label names.
    labels = array(
        lit("session_count"),
        when(visit_length() <= SHORT_SESSION_MAX_MS, "visitLength_10_le").otherwise(
            "visitLength_10_gt"
        ),
        when(
            col("step_length") <= SHALLOW_SESSION_MAX_STEPS, "visitStep_5_le"
        ).otherwise("visitStep_5_gt"),
    )
    with_start_day = summaries.withColumn(
        "start_day", format_time(col("start_second"), "day")
    )
    return count_by_label(with_start_day, labels, by=["start_day"])


def join_user_profiles(
    summaries: DataFrame, profiles: DataFrame, actions: DataFrame
) -> DataFrame:
    """Join per-user summaries of `actions` to `profiles` on `user_id`. Duplicate profiles multiply `step_length`."""
    is_logged_in = col("user_id").isNotNull()
    joined = lookup_join(
        summaries,
        deduplicate_with_counts(profiles),
        "user_id",
        skewed_like=actions.filter(is_logged_in),
    )
    return joined.withColumn("step_length", col("step_length") * col("copies")).drop(
        "copies"
    )


def session_stats_by_segment(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Count short, shallow and paying sessions by gender, by occupation and by age band.

    An action is counted once per matching profile row. Actions are pre-aggregated by session and user before being
    joined to the profiles and exploded across the three dimensions.
    """
    age_band_column = age_band(col("age")).cast("string").alias("age_band")
    segments = [
        struct(lit(dimension).alias("dimension"), col(dimension).alias("segment"))
        for dimension in ("gender", "professional", "age_band")
    ]
    summaries = (
        to_partial_summaries(filter_timed_actions(actions, "session_id", "user_id"))
        .groupBy("session_id", "user_id")
        .agg(
            *summary_merge_aggs(),
            bool_or(col("pay_product_ids").isNotNull()).alias("pays"),
        )
    )
    return (
        join_user_profiles(
            summaries,
            users.select("user_id", "gender", "professional", age_band_column),
            actions,
        )
        .select("*", inline(array(*segments)))
        .groupBy("dimension", "segment", "session_id")
        .agg(*summary_merge_aggs(), bool_or("pays").alias("pays"))
        .groupBy("dimension", "segment")
        .agg(*bucket_count_aggs(), count_if("pays").alias("paying_count"))
    )
