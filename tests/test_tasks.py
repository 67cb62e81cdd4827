"""Stored report tasks are validated and produce the same audience sizes whether run together or individually."""

from __future__ import annotations

from shoptrail.plans.report import audience_actions
from shoptrail.plans.tasks import all_tasks_audience_sizes
from tests.comparison import query_duckdb


def test_invalid_tasks_report_errors_and_valid_tasks_match_individual_runs(
    spark, awkward_shop
):
    conditions = dict(query_duckdb(awkward_shop, "FROM report_tasks"))
    audience_sizes = {
        row.task_id: row
        for row in all_tasks_audience_sizes(spark, awkward_shop).collect()
    }
    assert audience_sizes.keys() == conditions.keys()
    assert {
        task_id: row.problem for task_id, row in audience_sizes.items() if row.problem
    } == {
        **dict.fromkeys(["task-6", "task-7"], "startAge is not an integer"),
        "task-8": "startDate is not a string",
        **dict.fromkeys(
            ["task-9", "task-10", "task-11"], "the conditions are not a JSON object"
        ),
    }
    for task_id, row in audience_sizes.items():
        actions = (
            []
            if row.problem
            else audience_actions(spark, awkward_shop, conditions[task_id]).collect()
        )
        assert (row.action_count, row.user_count) == (
            len(actions),
            len({action.user_id for action in actions}),
        )
