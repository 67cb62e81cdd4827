"""Helpers for building small test datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.schemas import NO_ID, SCHEMAS
from shoptrail.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Rows = Sequence[tuple | Mapping]


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls.

    `schema` is either a flat DDL string or the name of an input table.
    """
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from a schema and rows, as accepted by `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_file(data_dir: Path | str, table_name: str, rows: Rows) -> None:
    """Atomically append a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, tables: Mapping[str, Rows], files: int = 1) -> str:
    """Write each input table round-robin across `files` files and return the data directory."""
    for table_name, rows in tables.items():
        for file_index in range(files):
            append_file(data_dir, table_name, rows[file_index::files])
    return str(data_dir)


def make_action(
    session_id: str | None,
    time: str | None,
    page_id: int = 1,
    user_id: int | None = 1,
    **columns,
) -> dict:
    """Build an action log row, deriving `action_date` from `time`."""
    defaults = {
        "action_date": (time or "2024-03-01")[:10],
        "click_category_id": NO_ID,
        "click_product_id": NO_ID,
    }
    return {
        **defaults,
        "city_id": 1,
        "session_id": session_id,
        "action_time": time,
        "page_id": page_id,
        "user_id": user_id,
        **columns,
    }


def make_click_record(
    offset: int, arrival_ms: float, line: str | None, shard: int = 0
) -> tuple:
    """Build an ad-click log row."""
    return (
        shard,
        offset,
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=arrival_ms),
        line,
    )
