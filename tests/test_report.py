"""Test the offline report against hand-computed results for a small action log."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError

from shoptrail.conditions import Conditions, ConditionsError, parse_conditions
from shoptrail.report import RESULT_TABLES, OfflineReport
from tests.comparison import assert_rows_equal
from tests.rows import make_action, make_df

CONDITIONS = json.dumps(
    {
        "startDate": "2024-02-29",
        "endDate": "2024-03-02",
        "startAge": 20,
        "endAge": 50,
        "targetPageFlow": "1,2,3,4,5",
    }
)
USERS = [
    {"user_id": 1, "age": 25},
    {"user_id": 2, "age": 30},
    {"user_id": 3, "age": 20},
    {"user_id": 4, "age": None},
]
ACTIONS = [
    make_action("s1", "2024-03-01 10:00:00", 1, search_keyword="phone"),
    make_action(
        "s1", "2024-03-01 10:00:02", 2, click_category_id=1, click_product_id=11
    ),
    make_action(
        "s1", "2024-03-01 10:00:02", 3, click_category_id=1, click_product_id=12
    ),
    make_action(
        "s1",
        "2024-03-01 10:00:07",
        4,
        order_category_ids="1,2",
        order_product_ids="11,12",
    ),
    make_action(
        "s1", "2024-03-01 10:00:10", 5, pay_category_ids="1", pay_product_ids="11"
    ),
    make_action(
        "s_2", "2024-03-01 10:59:55", 1, 2, click_category_id=2, click_product_id=11
    ),
    make_action(
        "s_2", "2024-03-01 10:59:57", 9, 2, click_category_id=2, click_product_id=11
    ),
    make_action(
        "s_2", "2024-03-01 10:59:59", 2, 2, click_category_id=1, click_product_id=11
    ),
    make_action(
        "s_2",
        "2024-03-01 11:00:01",
        3,
        2,
        click_category_id=2,
        order_category_ids="3",
        order_product_ids="13",
    ),
    make_action(
        "s_2",
        "2024-03-01 11:00:03",
        4,
        2,
        order_category_ids="10,10,",
        order_product_ids="14",
    ),
    make_action("s_2", "2024-03-01 11:00:06", 1, 2, search_keyword="laptop"),
    make_action("s3", "2024-03-01 11:30:00"),
    make_action("s3", "2024-03-01 25:00:00"),
    make_action(None, "2024-03-01 11:30:00"),
    make_action("too-young", "2024-03-01 12:00:00", user_id=3, click_category_id=5),
    make_action("no-age", "2024-03-01 12:00:00", user_id=4, click_category_id=5),
    make_action("unknown-user", "2024-03-01 12:00:00", user_id=9, click_category_id=5),
    make_action("too-late", "2024-03-02 00:00:00", click_category_id=5),
    make_action("too-early", "2024-02-29 23:59:59", click_category_id=5),
]


def run(report, conditions=CONDITIONS, **options):
    actions_df = make_df(report.spark, "user_visit_action", ACTIONS)
    users_df = make_df(report.spark, "user_info", USERS)
    return report.run(actions_df, users_df, conditions, **options)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    offline_report = OfflineReport(spark, str(tmp_path_factory.mktemp("report")))
    run(offline_report, task_id="t")
    return offline_report


def read_report_table(report, table_name):
    return report.tables[table_name].read("t").drop("task_id")


def test_session_duration_and_step_thresholds_are_inclusive(report):
    assert_rows_equal(
        read_report_table(report, "session_stat_info"),
        [(CONDITIONS, 3, 66.7, 33.3, 66.7, 33.3)],
    )


def test_sample_larger_than_audience_contains_each_session_once(report):
    assert_rows_equal(
        read_report_table(report, "random_session_info"),
        [
            (
                "2024-03-01 10",
                1,
                "s1",
                "2024-03-01 10:00:00",
                5,
                10_000,
                "phone",
                "11,12",
                "11,12",
                "11",
            ),
            (
                "2024-03-01 10",
                2,
                "s_2",
                "2024-03-01 10:59:55",
                6,
                11_000,
                "laptop",
                "11,11,11",
                "13,14",
                "",
            ),
            ("2024-03-01 11", 1, "s3", "2024-03-01 11:30:00", 1, 0, "", "", "", ""),
        ],
    )


def test_category_ranking_breaks_ties_by_payments_and_ignores_orders_on_click_rows(
    report,
):
    assert_rows_equal(
        read_report_table(report, "category_top10"),
        [(1, "1", 3, 1, 1), (2, "2", 3, 1, 0), (3, "10", 0, 2, 0)],
    )


def test_category_without_clicks_has_no_top_sessions(report):
    assert_rows_equal(
        read_report_table(report, "top10"),
        [("1", 1, "s1", 2), ("1", 2, "s_2", 1), ("2", 1, "s_2", 3)],
    )


def test_page_outside_target_flow_interrupts_transition(report):
    assert_rows_equal(
        read_report_table(report, "page_conversion"),
        [
            ("1_2", 1, 4, 0.25),
            ("2_3", 2, 2, 1.0),
            ("3_4", 2, 2, 1.0),
            ("4_5", 1, 2, 0.5),
        ],
    )


def test_invalid_actions_are_quarantined(report):
    quarantined_df = report.quarantine.read("t").select(
        "session_id", "action_time", "verdict"
    )
    assert_rows_equal(
        quarantined_df,
        [
            ("s3", "2024-03-01 25:00:00", "bad_time"),
            (None, "2024-03-01 11:30:00", "no_session"),
        ],
    )


def test_task_id_cannot_be_reused_with_different_conditions(report):
    with pytest.raises(ConditionsError, match="other conditions"):
        run(report, "{}", task_id="t")


def test_run_fails_on_write_error_and_completes_on_restart(spark, report, tmp_path):
    blocking_file = tmp_path / "top10"
    blocking_file.write_text("a file where the table's folder should be")
    with pytest.raises(Py4JJavaError):
        run(OfflineReport(spark, str(tmp_path)), task_id="t")
    blocking_file.unlink()

    restarted = OfflineReport(spark, str(tmp_path))
    assert restarted.tables["category_top10"].has("t") and not restarted.tables[
        "top10"
    ].has("t")
    run(restarted, task_id="t")
    for name in RESULT_TABLES:
        assert_rows_equal(
            restarted.tables[name].read(), report.tables[name].read("t").collect()
        )


def test_runs_without_task_id_get_unique_ids_and_append_results(spark, tmp_path):
    offline_report = OfflineReport(spark, str(tmp_path))
    task_ids = {
        run(offline_report, task_id=task_id, results=["category_top10"])
        for task_id in (None, None, "a/b *")
    }
    assert len(task_ids) == 3
    assert_rows_equal(
        offline_report.tables["category_top10"].read().groupBy("task_id").count(),
        [(task, 3) for task in task_ids],
    )


def test_invalid_conditions_are_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(ConditionsError):
        run(OfflineReport(spark, str(tmp_path)), '{"startAge": "twenty"}')
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("{}", Conditions()),
        (
            '{"startDate": "", "endDate": null, "startAge": "", "endAge": null}',
            Conditions(),
        ),
        (
            "{'endDate':'2024','startAge':0,'endAge':'-3','targetPageFlow':'1, 2'}",
            Conditions(None, "2024", 0, -3, ("1", " 2")),
        ),
    ],
)
def test_parses_valid_conditions(text, expected):
    assert parse_conditions(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "[]",
        '{"startDate": "',
        "{} {}",
        '{"endDate": 1}',
        '{"endAge": 1.5}',
        '{"endAge": " 1"}',
        '{"endAge": []}',
    ],
)
def test_rejects_invalid_conditions(text):
    with pytest.raises(ConditionsError):
        parse_conditions(text)


def test_audience_selection_scans_actions_twice_and_users_once(strained, tmp_path):
    def make_counted_df(table_name, rows):
        rows_read = strained.sparkContext.accumulator(0)
        df = make_df(strained, table_name, rows)
        return (
            df.mapInArrow(
                lambda batches: (rows_read.add(len(b)) or b for b in batches), df.schema
            ),
            rows_read,
        )

    (actions_df, actions_read), (users_df, users_read) = make_counted_df(
        "user_visit_action", ACTIONS
    ), make_counted_df("user_info", USERS)
    OfflineReport(strained, str(tmp_path)).run(actions_df, users_df, CONDITIONS)
    assert (actions_read.value, users_read.value) == (2 * len(ACTIONS), len(USERS))
