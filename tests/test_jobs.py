"""Test every built-in job against its reference SQL on sample data, edge cases and empty tables."""

from __future__ import annotations

import inspect

import pytest

from shoptrail.cli import get_available_jobs
from tests.comparison import assert_matches_sql
from tests.running import STRESS_CONF, run_checks_concurrently, session_settings

JOBS = get_available_jobs()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}
WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]


@pytest.fixture(scope="module")
def on_sample(request, spark, small_shop):
    def check(name):
        assert_matches_sql(
            JOBS[name](spark, small_shop), small_shop, SQL_STATEMENTS[name]
        )

    return run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_shop):
    def check(name):
        assert_matches_sql(
            JOBS[name](spark, awkward_shop), awkward_shop, SQL_STATEMENTS[name]
        )

    with session_settings(spark, STRESS_CONF):
        return run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_shop):
    def check(name):
        result_df = JOBS[name](spark, empty_shop)
        if SQL_STATEMENTS[name]:
            assert_matches_sql(result_df, empty_shop, SQL_STATEMENTS[name])
        else:
            assert result_df.collect() == []

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases_and_hot_keys(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
