"""Test jobs against hand-computed results, as an independent check on both the jobs and their reference SQL."""

from __future__ import annotations

import pytest

from shoptrail.cli import get_available_jobs
from shoptrail.functions.times import DAY_MS, HOUR_MS, epoch_seconds
from tests.comparison import assert_rows_equal
from tests.rows import make_action, make_click_record, write_tables
from tests.running import run_checks_concurrently

MIDNIGHT_MS = epoch_seconds("2024-03-02") * 1_000


def make_session_actions(session_id, *pages):
    """Build one action per page, ten seconds apart."""
    return [
        make_action(session_id, f"2024-03-01 10:00:{step}0", page)
        for step, page in enumerate(pages)
    ]


def make_action_on_day(day, user_id=1, **columns):
    return make_action("s", f"2024-03-0{day} 00:00:00", user_id=user_id, **columns)


def clicks(*specs):
    """Build click records from `(count, ms after midnight, user, ad)` tuples, with arrival time equal to event time."""
    lines = [
        (MIDNIGHT_MS + ms, f"{MIDNIGHT_MS + ms} a b {user} {ad}")
        for n, ms, user, ad in specs
        for _ in range(n)
    ]
    return [make_click_record(offset, *line) for offset, line in enumerate(lines)]


CASES = {
    "page_funnel": (
        {
            "user_visit_action": [
                *make_session_actions("a", 1, 9, 2, 3),
                *make_session_actions("b", 3, 1, 2),
                *make_session_actions("c", 2, 1),
                *make_session_actions("d", 1, 1),
            ]
        },
        [
            (1, 4, None),
            (2, 2, 0.5),
            (3, 1, 0.5),
            (4, 0, 0.0),
            (5, 0, None),
            (6, 0, None),
            (7, 0, None),
        ],
    ),
    "page_engagement": (
        {
            "user_visit_action": [
                *make_session_actions("a", 1, 2, 1),
                *make_session_actions("b", 3),
                *make_session_actions("c", 1),
                *make_session_actions("c", 1),
            ]
        },
        [(1, 4, 2, 2, 0, 5.0), (2, 1, 0, 0, 0, 10.0), (3, 1, 1, 1, 1, None)],
    ),
    "user_retention": (
        {
            "user_visit_action": [
                make_action_on_day(1),
                make_action_on_day(3),
                make_action_on_day(3),
                make_action_on_day(1, 2),
                make_action_on_day(3, 3),
                make_action_on_day(2, None),
            ]
        },
        [
            ("2024-03-01", 0, 2, 2, 1.0),
            ("2024-03-01", 2, 1, 2, 0.5),
            ("2024-03-03", 0, 1, 1, 1.0),
        ],
    ),
    "order_payment_delay": (
        {
            "user_visit_action": [
                make_action_on_day(1, pay_product_ids="7,8"),
                make_action_on_day(2, order_product_ids="7,8,9", pay_product_ids="9"),
                make_action_on_day(3, order_product_ids="7", pay_product_ids="7, 8,6"),
                make_action_on_day(4, 2, pay_product_ids="8"),
            ]
        },
        [
            (1, "7", "2024-03-02 00:00:00", "2024-03-03 00:00:00", 86_400),
            (1, "8", "2024-03-02 00:00:00", None, None),
            (1, "9", "2024-03-02 00:00:00", "2024-03-02 00:00:00", 0),
        ],
    ),
    "dimension_audit": (
        {
            "user_visit_action": [
                make_action_on_day(1, click_product_id=7),
                make_action_on_day(1, 2, order_product_ids="7,07,07,,8", city_id=5),
            ],
            "user_info": [{"user_id": 1}] * 2,
            "product_info": [{"product_id": 7}, {"product_id": 8}, {"product_id": 8}],
            "city_info": [(1, "Alpha", "North")],
        },
        [
            ("user_id", 2, 1, 1, 1),
            ("city_id", 2, 1, 1, 0),
            ("click_product_id", 1, 0, 0, 0),
            ("order_product_ids", 4, 2, 1, 1),
            ("pay_product_ids", 0, 0, 0, 0),
        ],
    ),
    "daily_category_ranking": (
        {
            "user_visit_action": [
                make_action_on_day(1, order_category_ids="9,10"),
                make_action_on_day(4, click_category_id=9),
                make_action_on_day(4, pay_category_ids="3,3"),
            ]
        },
        [
            ("2024-03-01", 1, "10", 0, 1, 0, None),
            ("2024-03-01", 2, "9", 0, 1, 0, None),
            ("2024-03-04", 1, "9", 1, 0, 0, 2),
            ("2024-03-04", 2, "3", 0, 0, 2, None),
        ],
    ),
    "ad_sliding_hour_peaks": (
        {"ads_log": clicks((2, -HOUR_MS, "u", 1), (1, -1, "u", 1), (1, 0, "u", 1))},
        [
            ("1", "2024-03-01", 2, MIDNIGHT_MS - HOUR_MS + 20_000),
            ("1", "2024-03-02", 3, MIDNIGHT_MS),
        ],
    ),
    "ad_rolling_day_offenders": (
        {
            "ads_log": clicks(
                (60, -1, "u", 1),
                (41, DAY_MS - 2, "u", 1),
                (60, -1, "v", 1),
                (41, DAY_MS - 1, "v", 1),
            )
        },
        [("u", "1", 101, 60)],
    ),
    "ad_order_attribution": (
        {
            "ads_log": clicks(
                (1, -5, 1, 9),
                (1, -5, 1, 10),
                (1, -9, 1, 1),
                (1, 1, 1, 2),
                (1, -HOUR_MS, 2, 3),
                (1, -HOUR_MS - 1, 3, 3),
            ),
            "user_visit_action": [
                make_action_on_day(2, user, order_product_ids="7")
                for user in (1, 1, 2, 3)
            ],
        },
        [
            ("2024-03-02", "10", 2, 1),
            ("2024-03-02", "3", 1, 1),
            ("2024-03-02", None, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_out(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by-hand")

    def check(name):
        tables, expected = CASES[name]
        assert_rows_equal(
            get_available_jobs()[name](spark, write_tables(root / name, tables)),
            expected,
        )

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(worked_out, name):
    worked_out[name].result()
