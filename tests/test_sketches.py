"""Test that approximate jobs match exact results within their error bounds."""

from __future__ import annotations

import math
from operator import itemgetter

import pytest
from pyspark.sql.functions import col, floor, hll_sketch_estimate, lit, sqrt, when

from shoptrail.operators.sketches import distinct_sketch, heavy_hitter_products
from shoptrail.plans.ads import approx_ad_reach
from shoptrail.plans.common import CLICKS_SQL, SESSIONS_SQL, timed_sql
from shoptrail.plans.products import approx_heavy_products
from shoptrail.plans.sessions import approx_session_quantiles
from shoptrail.plans.users import approx_daily_visitors
from tests.comparison import sort_rows, query_duckdb


@pytest.fixture(
    params=[("spark", "medium_shop"), ("strained", "awkward_shop")], ids=itemgetter(1)
)
def shop(request):
    return tuple(map(request.getfixturevalue, request.param))


def assert_estimates_close(estimated_df, exact_rows):
    for actual, expected in zip(
        sort_rows(estimated_df.collect()), sort_rows(exact_rows), strict=True
    ):
        assert actual[:-2] == expected[:-2]
        assert actual[-2:] == pytest.approx(expected[-2:], rel=0.05, abs=2)


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total_clicks = sum(exact_counts.values())
    estimates = {row.product_id: row.click_estimate for row in heavy_hitters}
    assert {row.total_clicks for row in heavy_hitters} == {total_clicks}
    assert {
        product
        for product, count in exact_counts.items()
        if count >= 0.002 * total_clicks
    } <= estimates.keys()
    for product, estimate in estimates.items():
        assert exact_counts[product] >= 0.001 * total_clicks
        assert abs(estimate - exact_counts[product]) <= 0.0005 * total_clicks


def test_daily_visitors_within_error_bounds(shop):
    exact_sql = """SELECT action_date, area, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
               FROM user_visit_action LEFT JOIN city_info USING (city_id) GROUP BY ALL"""
    assert_estimates_close(
        approx_daily_visitors(*shop), query_duckdb(shop[1], exact_sql)
    )


def test_ad_reach_within_error_bounds(shop):
    exact_sql = f"""WITH {CLICKS_SQL}
                SELECT ads_id, click_day, count(*), count(DISTINCT user_id), (
                    SELECT count(DISTINCT user_id) FROM clicks week
                    WHERE week.ads_id = today.ads_id AND today.click_day::DATE - week.click_day::DATE BETWEEN 0 AND 6
                )
                FROM clicks today GROUP BY ads_id, click_day"""
    assert_estimates_close(approx_ad_reach(*shop), query_duckdb(shop[1], exact_sql))


def test_distinct_sketch_handles_high_cardinality_empty_strings_and_nulls(spark):
    df = spark.range(500_000).withColumns(
        {"blank": lit(""), "nothing": lit(None).cast("string")}
    )
    estimates = df.agg(
        *(hll_sketch_estimate(distinct_sketch(name)) for name in df.columns)
    ).first()
    assert tuple(estimates) == (pytest.approx(500_000, rel=0.03), 1, 0)


def test_session_quantiles_within_rank_error_bounds(shop):
    values_sql = f"""WITH {timed_sql()}, {SESSIONS_SQL}
                 SELECT left(start_time, 10), metric, list(value ORDER BY value)
                 FROM sessions UNPIVOT (value FOR metric IN (visit_length, step_length)) GROUP BY ALL"""
    exact_values = {
        (day, metric): sorted_values
        for day, metric, sorted_values in query_duckdb(shop[1], values_sql)
    }
    result = approx_session_quantiles(*shop).collect()
    assert sorted(row[:2] for row in result) == sorted(exact_values)
    for day, metric, count, *quantiles in result:
        sorted_values = exact_values[day, metric]
        assert count == len(sorted_values)
        for fraction, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((fraction - 0.002) * count)
            max_rank = math.ceil((fraction + 0.002) * count)
            assert quantile in sorted_values[max(min_rank, 1) - 1 : max_rank]


def test_heavy_hitters_within_error_bounds(shop):
    exact_sql = "SELECT click_product_id, count(*) FROM user_visit_action WHERE click_product_id <> -1 GROUP BY ALL"
    assert_heavy_hitters(
        approx_heavy_products(*shop).collect(), dict(query_duckdb(shop[1], exact_sql))
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_id = when(col("id") % 4 == 0, floor(sqrt("id") / 4)).otherwise(
        col("id") + 1_000
    )
    actions_df = spark.range(200_000, numPartitions=3).select(
        product_id.alias("click_product_id")
    )
    assert_heavy_hitters(
        heavy_hitter_products(actions_df).collect(),
        dict(actions_df.groupBy("click_product_id").count().collect()),
    )
