"""Jobs that run report analyses for all tasks in `report_tasks` in a single batch.

Each job first validates the tasks and writes them to `checked_tasks` in `output`. Invalid tasks are skipped, with the
reason recorded in the `problem` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.folders import create_scratch_folder
from shoptrail.operators import tasks
from shoptrail.plans.common import POPULARITY_SQL, category_counts_sql, timed_sql
from shoptrail.reuse import write_and_read
from shoptrail.sources.tables import read_actions, read_table


def _load_validated_tasks(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    path = f"{output or create_scratch_folder(spark, 'tasks')}/checked_tasks"
    return write_and_read(
        tasks.validate_tasks(read_table(spark, data_dir, "report_tasks")), path
    )


def _read_inputs(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    valid_tasks = tasks.filter_valid_tasks(
        _load_validated_tasks(spark, data_dir, output)
    )
    return (
        read_actions(spark, data_dir),
        read_table(spark, data_dir, "user_info"),
        valid_tasks,
    )


def all_tasks_audience_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each task's matching action and user counts, or the reason it was skipped."""
    users = read_table(spark, data_dir, "user_info")
    return tasks.audience_sizes(
        read_actions(spark, data_dir),
        users,
        _load_validated_tasks(spark, data_dir, output),
    )


# Assumes that condition values contain no quote characters.
_SELECTED_SQL = """parsed AS (
    SELECT task_id, try_cast(replace(conditions, '''', '"') AS JSON) AS c FROM report_tasks
), tasks AS (
    SELECT task_id, nullif(c ->> 'startDate', '') AS start_date, nullif(c ->> 'endDate', '') AS end_date,
           try_cast(c ->> 'startAge' AS HUGEINT) AS start_age, try_cast(c ->> 'endAge' AS HUGEINT) AS end_age,
           c ->> 'targetPageFlow' AS flow
    FROM parsed
    WHERE json_type(c) = 'OBJECT'
      AND coalesce(json_type(c, '$.startDate'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(c, '$.endDate'), 'NULL') IN ('VARCHAR', 'NULL')
      AND regexp_full_match(coalesce(c ->> 'startAge', ''), '(-?[0-9]+)?')
      AND regexp_full_match(coalesce(c ->> 'endAge', ''), '(-?[0-9]+)?')
), selected AS (
    SELECT task_id, flow, a.*
    FROM user_visit_action a
    JOIN user_info USING (user_id)
    JOIN tasks ON (start_date IS NULL OR action_date > start_date) AND (end_date IS NULL OR action_date < end_date)
              AND (start_age IS NULL OR age > start_age) AND (end_age IS NULL OR age < end_age)
)"""


def all_tasks_session_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total, short and shallow sessions for each task's audience."""
    return tasks.session_stats_per_task(*_read_inputs(spark, data_dir, output))


ALL_TASKS_SESSION_STATS_SQL = f"""
WITH {_SELECTED_SQL}, {timed_sql("selected")}, sessions AS (
    SELECT task_id, session_id, max(sec) - min(sec) AS duration, count(*) AS steps FROM timed GROUP BY ALL
)
SELECT task_id, count(session_id) AS session_count,
       count(*) FILTER (duration <= 10) AS short_count, count(*) FILTER (steps <= 5) AS shallow_count
FROM tasks LEFT JOIN sessions USING (task_id)
GROUP BY ALL
"""


def all_tasks_top_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top 10 categories for each task's audience."""
    return tasks.top_categories_per_task(*_read_inputs(spark, data_dir, output))


ALL_TASKS_TOP_CATEGORIES_SQL = f"""
WITH {_SELECTED_SQL}, {category_counts_sql("selected", by="task_id,")}
SELECT task_id, row_number() OVER (PARTITION BY task_id ORDER BY {POPULARITY_SQL})::INT AS rank_no,
       * EXCLUDE (task_id)
FROM category_counts
QUALIFY rank_no <= 10
"""


def all_tasks_page_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute page-to-page conversion rates for each task, using its own audience and page flow."""
    return tasks.page_conversion_per_task(*_read_inputs(spark, data_dir, output))


ALL_TASKS_PAGE_CONVERSION_SQL = f"""
WITH {_SELECTED_SQL}, {timed_sql("selected")}, steps AS (
    SELECT task_id, flow, page_id,
           lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY sec, page_id) AS next_page,
           count(*) OVER (PARTITION BY task_id, page_id) AS visit_count
    FROM timed
)
SELECT task_id, page_id || '_' || next_page AS page_step, count(*) AS transition_count, visit_count,
       count(*) / visit_count AS rate
FROM steps
WHERE contains(',' || flow || ',', ',' || page_id || ',' || next_page || ',')
GROUP BY task_id, page_step, visit_count
"""
