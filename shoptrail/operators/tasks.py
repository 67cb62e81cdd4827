"""Run an analysis for all stored report tasks in a single pass over the action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    split,
    try_element_at,
    when,
)

from shoptrail.conditions import AGE_BOUND_LIMIT, INTEGER, Conditions
from shoptrail.functions.loose_json import scalar_text, type_name, parse_json_items
from shoptrail.operators import categories, pages, sessions
from shoptrail.operators.actions import hot_session_predicate
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.timelines import deduplicate_with_counts
from shoptrail.reuse import materialize

# Age bins are the join key to tasks: one bin per year, with out-of-range ages clamped and a separate bin for nulls.
_YOUNGEST_BIN = 0
_OLDEST_BIN = 120
_NO_AGE_BIN = -1


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Parse each task's conditions into columns using the `parse_conditions` rules, reporting errors in `problem`."""

    def get_json_field(key: str) -> Column:
        matches = F.filter(
            "items", lambda item: (item["depth"] == 1) & (item["key"] == f'"{key}"')
        )
        return try_element_at(matches["value"], lit(-1))

    def parse_string(key: str) -> Column:
        return when(
            (type_name(col(key)) == "string") & is_set(key), scalar_text(col(key))
        )

    def parse_age(key: str) -> Column:
        age_text = scalar_text(col(key))
        clamped = greatest(
            least(age_text.cast("double"), lit(AGE_BOUND_LIMIT)), lit(-AGE_BOUND_LIMIT)
        )
        return when(age_text.rlike(rf"^{INTEGER}\z"), clamped.cast("long"))

    def is_set(key: str) -> Column:
        return ~col(key).isin("null", '""')

    parsers = {
        "startDate": parse_string,
        "endDate": parse_string,
        "startAge": parse_age,
        "endAge": parse_age,
    }
    error = when(
        ~get("items", 0)["value"].eqNullSafe("{"),
        "the conditions are not a JSON object",
    )
    for key, parser in parsers.items():
        expected_type = "a string" if parser is parse_string else "an integer"
        error = error.when(
            is_set(key) & parser(key).isNull(), f"{key} is not {expected_type}"
        )
    parsed = parse_json_items(tasks.withColumn("text", col("conditions")), "text")
    validated = parsed.withColumns(
        {key: get_json_field(key) for key in [*parsers, "targetPageFlow"]}
    ).select(
        "task_id",
        "conditions",
        error,
        *(parser(key) for key, parser in parsers.items()),
        coalesce(split(parse_string("targetPageFlow"), ","), array()),
    )
    return materialize(
        validated.toDF("task_id", "conditions", "problem", *Conditions._fields),
        "checked-tasks",
    )


def filter_valid_tasks(validated_tasks: DataFrame) -> DataFrame:
    """Filter the output of `validate_tasks` to tasks with no validation error."""
    return validated_tasks.filter(col("problem").isNull())


def _age_bin(age: Column) -> Column:
    return least(greatest(age, lit(_YOUNGEST_BIN)), lit(_OLDEST_BIN)).cast("int")


def join_matching_tasks(df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Join each row to the valid `tasks` whose conditions match its `action_date` and `age`, adding `task_id`.

    Exploding each task's age range into bins turns the range join into an equi-join.
    """
    age, date = col("age"), col("action_date")
    start_age, end_age, start_date, end_date = map(
        col, ("start_age", "end_age", "start_date", "end_date")
    )
    first_bin = when(start_age.isNull(), _NO_AGE_BIN).otherwise(_age_bin(start_age + 1))
    last_bin = when(end_age.isNull(), _OLDEST_BIN).otherwise(_age_bin(end_age - 1))
    task_bins = tasks.select(
        "task_id",
        start_age,
        end_age,
        start_date,
        end_date,
        explode(sequence(first_bin, last_bin)).alias("age_bin"),
    )
    binned = df.withColumn(
        "age_bin", when(age.isNull(), _NO_AGE_BIN).otherwise(_age_bin(age))
    )
    return (
        lookup_join(binned, task_bins, "age_bin")
        .filter(
            (start_age.isNull() | (age > start_age))
            & (end_age.isNull() | (age < end_age))
        )
        .filter(
            (start_date.isNull() | (date > start_date))
            & (end_date.isNull() | (date < end_date))
        )
        .select("task_id", *df.columns)
    )


def _with_age(actions: DataFrame, users: DataFrame) -> DataFrame:
    ages = deduplicate_with_counts(users.select("user_id", "age"))
    return lookup_join(actions.filter(col("user_id").isNotNull()), ages, "user_id")


def audience_sizes(
    actions: DataFrame, users: DataFrame, validated_tasks: DataFrame
) -> DataFrame:
    """Return each task from `validate_tasks` with its `problem` and counts of matching actions and distinct users."""
    daily_counts = actions.groupBy("user_id", "action_date").agg(
        count("*").alias("actions")
    )
    ages = deduplicate_with_counts(users.select("user_id", "age"))
    matched = join_matching_tasks(
        daily_counts.join(ages, "user_id"), filter_valid_tasks(validated_tasks)
    )
    sizes = matched.groupBy("task_id").agg(
        F.sum(col("actions") * col("copies")).alias("action_count"),
        count_distinct("user_id").alias("user_count"),
    )
    return (
        validated_tasks.select("task_id", "problem")
        .join(sizes, "task_id", "left")
        .fillna(0)
    )


def session_stats_per_task(
    actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Count total, short and shallow sessions per valid task, returning zeros for tasks with no matches.

    Actions are pre-aggregated by session, user and date before the join fans them out to tasks.
    """
    logged_in = actions.filter(col("user_id").isNotNull())
    summaries = sessions.session_summaries(logged_in, by=["user_id", "action_date"])
    counts = (
        join_matching_tasks(
            sessions.join_user_profiles(
                summaries, users.select("user_id", "age"), actions
            ),
            tasks,
        )
        .groupBy("task_id", "session_id")
        .agg(*sessions.summary_merge_aggs())
        .groupBy("task_id")
        .agg(*sessions.bucket_count_aggs())
    )
    return tasks.select("task_id").join(counts, "task_id", "left").fillna(0)


def top_categories_per_task(
    actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return the top categories per valid task, using counts pre-aggregated once by date and age."""
    base_counts = categories.category_counts(
        _with_age(actions, users), by=["action_date", "age"]
    )
    task_counts = (
        join_matching_tasks(base_counts, tasks)
        .groupBy("task_id", "category_id")
        .agg(*(F.sum(name).alias(name) for name in categories.COUNT_COLUMNS))
    )
    return categories.rank_categories(task_counts, by=["task_id"])


def page_conversion_per_task(
    actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Compute page-to-page conversion rates for each valid task's audience and page flow."""
    flow_tasks = tasks.filter(size("page_flow") > 1)
    flow_steps = flow_tasks.select(
        "task_id", "page_flow", posexplode("page_flow").alias("place", "to_text")
    ).select(
        "task_id",
        concat(get("page_flow", col("place") - 1), lit("_"), "to_text").alias(
            "page_step"
        ),
    )
    steps = pages.page_steps(_with_age(actions, users), by=["action_date", "age"])
    task_steps = join_matching_tasks(steps, flow_tasks).drop("action_date", "age")
    transitions = pages.page_transitions(
        task_steps, hot_session_predicate(actions), by=["task_id"]
    )
    return (
        pages.page_transition_counts(transitions, by=["task_id"])
        .select("task_id", pages.page_step(), "transition_count", "visit_count", "rate")
        .join(flow_steps, ["task_id", "page_step"], "left_semi")
    )
