"""Test physical plans for predicate pushdown, column pruning, and scan and shuffle counts."""

from __future__ import annotations

import re

import pytest

from shoptrail.plans import ads, categories, pages, report, search, sessions
from tests.running import session_settings


@pytest.fixture
def plan_of(spark, small_shop, capsys):
    def explain(job):
        job(spark, small_shop).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_audience_filters_are_pushed_down_to_both_scans(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", plan_of(report.audience_actions))
    )
    for predicate in (
        "GreaterThan(action_date,2024-02-26)",
        "LessThan(action_date,2024-03-10)",
        "GreaterThan(age,20)",
        "LessThan(age,50)",
    ):
        assert predicate in pushed_filters


def test_users_are_broadcast_only_below_threshold(spark, plan_of):
    assert count("BroadcastHashJoin", plan_of(report.audience_actions)) == 1
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert count("BroadcastHashJoin", plan_of(report.audience_actions)) == 0


def test_session_metrics_prune_columns_and_preaggregate_before_single_shuffle(plan_of):
    plan = plan_of(sessions.session_metrics)
    assert "ReadSchema: struct<session_id:string,action_time:string>" in plan
    assert "partial_min" in plan
    assert count("Exchange", plan) == 1


def test_timestamps_and_log_lines_are_parsed_once(plan_of):
    assert plan_of(sessions.session_metrics).count("RLIKE") == 1
    assert plan_of(ads.ad_city_top_ads).count("split(") == 1


def test_category_counts_use_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(categories.category_counts)
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 1)


def test_transitions_and_visits_share_one_scan(plan_of):
    assert count("Scan", plan_of(pages.page_transition_counts)) == 1


def test_top_k_limits_are_applied_before_shuffle(plan_of):
    assert count("TakeOrderedAndProject", plan_of(sessions.session_sample_exact)) == 1
    assert count("WindowGroupLimit", plan_of(search.daily_top_keywords)) == 2


@pytest.mark.parametrize(
    "job", [categories.daily_category_ranking, sessions.hourly_quota]
)
def test_subquery_total_reuses_exchange(spark, small_shop, capsys, job):
    result_df = job(spark, small_shop)
    result_df.collect()
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
