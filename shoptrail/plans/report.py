"""Jobs that run the offline report for a single task, either in full or one analysis at a time.

Each job filters the audience by the task's JSON `conditions` and appends to the result tables in `output`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shoptrail.conditions import parse_conditions
from shoptrail.folders import create_scratch_folder
from shoptrail.operators.audience import repeat_copies, select_actions, tag_task
from shoptrail.plans.common import (
    AUDIENCE_SQL,
    DEFAULT_CONDITIONS,
    DEFAULT_TASK_ID,
    POPULARITY_SQL,
    SESSIONS_SQL,
    TRANSITIONS_SQL,
    category_counts_sql,
    timed_sql,
)
from shoptrail.report import RESULT_TABLES, OfflineReport
from shoptrail.sources.tables import read_actions, read_table


def _open_report(spark: SparkSession, output: str | None) -> OfflineReport:
    return OfflineReport(spark, output or create_scratch_folder(spark, "report"))


def _run_report(
    report: OfflineReport,
    data_dir: str,
    conditions: str,
    task_id: str | None,
    results: Collection[str] = RESULT_TABLES,
) -> str:
    actions = read_actions(report.spark, data_dir)
    users = read_table(report.spark, data_dir, "user_info")
    return report.run(actions, users, conditions, task_id, results)


def _run_single_analysis(
    table_name: str,
    spark: SparkSession,
    data_dir: str,
    conditions: str,
    task_id: str,
    output: str | None,
) -> DataFrame:
    report = _open_report(spark, output)
    return report.tables[table_name].read(
        _run_report(report, data_dir, conditions, task_id, [table_name])
    )


def audience_actions(
    spark: SparkSession,
    data_dir: str,
    conditions: str = DEFAULT_CONDITIONS,
    task_id: str = DEFAULT_TASK_ID,
) -> DataFrame:
    """Filter actions by the task's date and age bounds, returning each action once per matching user profile row."""
    actions = read_actions(spark, data_dir)
    users = read_table(spark, data_dir, "user_info")
    return tag_task(
        repeat_copies(select_actions(actions, users, parse_conditions(conditions))),
        task_id,
    )


AUDIENCE_ACTIONS_SQL = (
    f"WITH {AUDIENCE_SQL} SELECT 'task-0' AS task_id, * FROM audience"
)


def session_stats_report(
    spark: SparkSession,
    data_dir: str,
    conditions: str = DEFAULT_CONDITIONS,
    task_id: str = DEFAULT_TASK_ID,
    output: str | None = None,
) -> DataFrame:
    """Compute the percentage of the audience's sessions in each duration and depth bucket."""
    return _run_single_analysis(
        "session_stat_info", spark, data_dir, conditions, task_id, output
    )


SESSION_STATS_REPORT_SQL = f"""
WITH {AUDIENCE_SQL}, {timed_sql("audience")}, {SESSIONS_SQL}
SELECT 'task-0' AS task_id, '{DEFAULT_CONDITIONS}' AS conditions, count(*) AS session_count,
       coalesce(floor(count_if(visit_length <= 10000) / count(*) * 1000 + 0.5) / 10, 0) AS short_pct,
       coalesce(floor(count_if(visit_length > 10000) / count(*) * 1000 + 0.5) / 10, 0) AS long_pct,
       coalesce(floor(count_if(step_length <= 5) / count(*) * 1000 + 0.5) / 10, 0) AS shallow_pct,
       coalesce(floor(count_if(step_length > 5) / count(*) * 1000 + 0.5) / 10, 0) AS deep_pct
FROM sessions
"""


def session_hourly_sample(
    spark: SparkSession,
    data_dir: str,
    conditions: str = DEFAULT_CONDITIONS,
    task_id: str = DEFAULT_TASK_ID,
    output: str | None = None,
) -> DataFrame:
    """Sample about 1,000 of the audience's sessions with their details, stratified by hour in proportion to traffic."""
    return _run_single_analysis(
        "random_session_info", spark, data_dir, conditions, task_id, output
    )


def top_categories(
    spark: SparkSession,
    data_dir: str,
    conditions: str = DEFAULT_CONDITIONS,
    task_id: str = DEFAULT_TASK_ID,
    output: str | None = None,
) -> DataFrame:
    """Return the audience's top 10 categories, ranked by clicks, then orders, then payments."""
    return _run_single_analysis(
        "category_top10", spark, data_dir, conditions, task_id, output
    )


TOP_CATEGORIES_SQL = f"""
WITH {AUDIENCE_SQL}, {category_counts_sql("audience")}
SELECT 'task-0' AS task_id, row_number() OVER (ORDER BY {POPULARITY_SQL})::INT AS rank_no, *
FROM category_counts
QUALIFY rank_no <= 10
"""


def top_category_sessions(
    spark: SparkSession,
    data_dir: str,
    conditions: str = DEFAULT_CONDITIONS,
    task_id: str = DEFAULT_TASK_ID,
    output: str | None = None,
) -> DataFrame:
    """Return the top 10 sessions by click count for each of the audience's top 10 categories."""
    return _run_single_analysis("top10", spark, data_dir, conditions, task_id, output)


TOP_CATEGORY_SESSIONS_SQL = f"""
WITH {AUDIENCE_SQL}, {category_counts_sql("audience")}, session_clicks AS (
    SELECT click_category_id::VARCHAR AS category_id, session_id, count(*) AS click_count
    FROM audience
    WHERE click_category_id <> -1 AND session_id IS NOT NULL
    GROUP BY ALL
)
SELECT 'task-0' AS task_id, category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS rank_no,
       session_id, click_count
FROM session_clicks
WHERE category_id IN (SELECT category_id FROM category_counts ORDER BY {POPULARITY_SQL} LIMIT 10)
QUALIFY rank_no <= 10
"""


def page_flow_conversion(
    spark: SparkSession,
    data_dir: str,
    conditions: str = DEFAULT_CONDITIONS,
    task_id: str = DEFAULT_TASK_ID,
    output: str | None = None,
) -> DataFrame:
    """Compute the audience's conversion rate for each transition in the task's target page flow."""
    return _run_single_analysis(
        "page_conversion", spark, data_dir, conditions, task_id, output
    )


PAGE_FLOW_CONVERSION_SQL = f"""
WITH {AUDIENCE_SQL}, {timed_sql("audience")}, {TRANSITIONS_SQL}
SELECT 'task-0' AS task_id, * FROM main_flow_hops
"""


def offline_report(
    spark: SparkSession,
    data_dir: str,
    conditions: str = DEFAULT_CONDITIONS,
    task_id: str | None = DEFAULT_TASK_ID,
    output: str | None = None,
) -> DataFrame:
    """Write all five analyses for an audience under one task ID and return each table's control totals."""
    report = _open_report(spark, output)
    return report.control_totals(_run_report(report, data_dir, conditions, task_id))


def offline_report_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery from a partially written report.

    Complete one task, interrupt a second between table writes, rerun it and return the control totals for both.
    """
    output_dir = output or create_scratch_folder(spark, "report")
    second_task_id = "task-1"
    second_conditions = '{"targetPageFlow": "1,2,3"}'
    _run_report(
        OfflineReport(spark, output_dir), data_dir, DEFAULT_CONDITIONS, DEFAULT_TASK_ID
    )
    _run_report(
        OfflineReport(spark, output_dir),
        data_dir,
        second_conditions,
        second_task_id,
        results=RESULT_TABLES[:1],
    )
    restarted_report = OfflineReport(spark, output_dir)
    _run_report(restarted_report, data_dir, second_conditions, second_task_id)
    return restarted_report.control_totals(DEFAULT_TASK_ID).union(
        restarted_report.control_totals(second_task_id)
    )


def _control_totals_sql(task_id: str, audience_cte: str, last_page: int) -> str:
    return f"""(
WITH {audience_cte}, {timed_sql("audience")}, {SESSIONS_SQL}, {TRANSITIONS_SQL}, {category_counts_sql("audience")},
quotas AS (
    SELECT least(count(*), floor(count(*) * 1000 / (SELECT count(*) FROM sessions) + 0.5)) AS quota
    FROM sessions
    GROUP BY left(start_time, 13)
), leaders AS (
    SELECT * FROM category_counts ORDER BY {POPULARITY_SQL} LIMIT 10
), leading_sessions AS (
    SELECT count(*) AS clicks
    FROM audience
    WHERE nullif(click_category_id, -1)::VARCHAR IN (SELECT category_id FROM leaders) AND session_id IS NOT NULL
    GROUP BY click_category_id, session_id
    QUALIFY row_number() OVER (PARTITION BY click_category_id ORDER BY count(*) DESC) <= 10
), totals (result_table, row_count, total) AS (
    SELECT 'session_stat_info', 1, count(*) FROM sessions
    UNION ALL SELECT 'random_session_info', sum(quota), count_if(quota > 0) FROM quotas
    UNION ALL SELECT 'category_top10', count(*), sum(click_count + order_count + pay_count) FROM leaders
    UNION ALL SELECT 'top10', count(*), sum(clicks) FROM leading_sessions
    UNION ALL SELECT 'page_conversion', count(*), sum(transition_count) FROM transitions
              WHERE from_page >= 1 AND to_page = from_page + 1 AND to_page <= {last_page}
)
SELECT '{task_id}' AS task_id, result_table,
       coalesce(row_count, 0)::BIGINT AS row_count, coalesce(total, 0)::BIGINT AS total
FROM totals
)"""


_EVERYBODY_SQL = (
    "audience AS (SELECT a.* FROM user_visit_action a JOIN user_info USING (user_id))"
)
OFFLINE_REPORT_SQL = _control_totals_sql("task-0", AUDIENCE_SQL, 7)
OFFLINE_REPORT_RESTART_SQL = (
    f"{OFFLINE_REPORT_SQL} UNION ALL {_control_totals_sql('task-1', _EVERYBODY_SQL, 3)}"
)
