"""Helpers for comparing a job's result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.tables import table_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def _connect(data_dir: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the tables in `data_dir` and return its rows."""
    with _connect(data_dir) as connection:
        return connection.execute(query).fetchall()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats only break ties, so rounding error cannot reorder rows."""
    return sorted(
        map(tuple, rows),
        key=lambda row: (
            [
                (value is not None, 0 if isinstance(value, float | None) else value)
                for value in row
            ],
            [value for value in row if isinstance(value, float)],
        ),
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two collections contain the same rows in any order, comparing floats with a relative `tolerance`."""
    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = [
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-14)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the result of `query`."""
    columns = query_duckdb(data_dir, f"DESCRIBE SELECT * FROM ({query})")
    assert actual.dtypes == [
        (name, _SPARK_TYPES[duckdb_type]) for name, duckdb_type, *_ in columns
    ]
    assert_rows_equal(actual, query_duckdb(data_dir, query))
