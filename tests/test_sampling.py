"""Test that samples meet their quotas, are deterministic for a given seed, and are unbiased."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql.functions import col, lit, overlay

from shoptrail.operators.sampling import sample_exact, sample_sessions
from shoptrail.operators.sessions import session_details, session_summaries
from shoptrail.plans.common import AUDIENCE_SQL
from shoptrail.plans.report import session_hourly_sample
from shoptrail.plans.sessions import (
    SESSION_DETAILS_SQL,
    SESSION_METRICS_SQL,
    session_sample_exact,
)
from shoptrail.sources.tables import read_actions
from tests.comparison import query_duckdb


def assert_proportional(sample, population, size):
    hourly_counts = Counter(start_time[:13] for _, start_time, *_ in population)
    quotas = {
        hour: min(count, math.floor(count * size / len(population) + 0.5))
        for hour, count in hourly_counts.items()
    }
    assert Counter(row.start_hour for row in sample) == +Counter(quotas)
    assert len({row.session_id for row in sample}) == len(sample)
    assert {row[2:] for row in sample} <= set(population)
    for row in sample:
        assert row.draw_no == sum(
            other.start_hour == row.start_hour and other.session_id <= row.session_id
            for other in sample
        )


def test_hourly_audience_sample_meets_all_quotas(spark, medium_shop):
    details_sql = SESSION_DETAILS_SQL.replace("FROM user_visit_action", "FROM audience")
    population = query_duckdb(medium_shop, f"WITH {AUDIENCE_SQL} FROM ({details_sql})")
    assert_proportional(
        session_hourly_sample(spark, medium_shop).drop("task_id").collect(),
        population,
        1_000,
    )


def test_hourly_sample_depends_on_seed_but_not_row_order(spark, awkward_shop):
    def collect_sample(df, seed):
        return sorted(
            sample_sessions(
                df, session_summaries(df), None, size=30, seed=seed
            ).collect()
        )

    actions_df = read_actions(spark, awkward_shop)
    sample = collect_sample(actions_df, seed=1)
    assert_proportional(sample, query_duckdb(awkward_shop, SESSION_DETAILS_SQL), 30)
    assert sample == collect_sample(actions_df.repartition(5, "page_id"), seed=1)
    assert sample != collect_sample(actions_df, seed=2)


def test_exact_sample_returns_1000_complete_sessions(spark, medium_shop):
    sample = sorted(session_sample_exact(spark, medium_shop).collect())
    assert [row.draw_no for row in sample] == list(range(1, 1_001))
    assert [row.session_id for row in sample] == sorted(
        {row.session_id for row in sample}
    )
    assert {row[1:] for row in sample} <= set(
        query_duckdb(medium_shop, SESSION_METRICS_SQL)
    )


def test_exact_sample_returns_all_sessions_when_size_exceeds_population(
    spark, awkward_shop
):
    sample = session_sample_exact(spark, awkward_shop).collect()
    assert sorted(row[1:] for row in sample) == sorted(
        query_duckdb(awkward_shop, SESSION_METRICS_SQL)
    )


def test_samples_are_uniform_and_independent_across_seeds(spark):
    df = spark.range(10_000).withColumn("key", col("id").cast("string"))
    first_ids, second_ids = (
        {row.id for row in sample_exact(df, "key", 1_000, seed).collect()}
        for seed in (1, 2)
    )
    assert all(
        60 < count < 140
        for count in Counter(row_id // 1_000 for row_id in first_ids).values()
    )
    assert 60 < len(first_ids & second_ids) < 140


def test_hourly_quotas_are_met_at_low_sampling_fraction(spark, medium_shop):
    actions_df = read_actions(spark, medium_shop).withColumn(
        "action_time", overlay("action_time", lit("01 0"), 9)
    )
    actions_df = actions_df.filter(col("action_time").startswith("2024-03"))
    sample = sample_sessions(
        actions_df, session_summaries(actions_df), None, size=6
    ).collect()
    assert sample
    assert_proportional(sample, session_details(actions_df, None).collect(), 6)
