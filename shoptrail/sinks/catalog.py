"""Load the action log and its dimensions into the catalog, so that downstream applications can query them by name.

Each table load is written to a new, numbered folder under the database location, and the table is repointed to it
once the write completes. These folders are the source of truth: an application that starts with an empty catalog,
such as Spark's in-memory one, re-registers the tables from them with `open_database`. Earlier loads are retained.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.concurrency import run_concurrently
from shoptrail.folders import list_names
from shoptrail.sinks.tables import has_success_marker, write_with_success_marker
from shoptrail.sources.schemas import SCHEMAS

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create `database` if it does not exist, at `location` or by default under `spark.sql.warehouse.dir`."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)" + (
        " LOCATION :location" if location else ""
    )
    spark.sql(statement, {"database": database, "location": location})


def open_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Register `database` and any missing warehouse tables from their latest complete loads; refresh the others."""
    create_database(spark, database, location)
    for name in WAREHOUSE_TABLES:
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        elif complete_loads := [
            folder
            for folder in _list_load_folders(spark, table).values()
            if has_success_marker(spark, folder)
        ]:
            spark.catalog.createTable(
                table, complete_loads[-1], "parquet", StructType.fromDDL(SCHEMAS[name])
            )


def overwrite_table(rows: DataFrame, table: str, cluster_by: str | None = None) -> None:
    """Create or replace `table` (`DATABASE.NAME`) with `rows`. A failed write leaves the existing table intact.

    Clustering enables file skipping for filters on `cluster_by` and, unlike partitioning, preserves column order.
    """
    spark = rows.sparkSession
    folder = f"{_table_folder(spark, table)}/load-{max(_list_load_folders(spark, table), default=0) + 1}"
    output_df = (
        rows.hint("rebalance", cluster_by).sortWithinPartitions(cluster_by)
        if cluster_by
        else rows
    )
    write_with_success_marker(output_df, folder)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})
    spark.catalog.createTable(table, folder, "parquet", rows.schema)


def load_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str
) -> None:
    """Overwrite `tables` in `database` without transforming the data. The action log is clustered by date."""
    create_database(spark, database)
    loads = [
        partial(
            overwrite_table,
            df,
            f"{database}.{name}",
            "action_date" if "action_date" in df.columns else None,
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, *loads)


def _table_folder(spark: SparkSession, table: str) -> str:
    database, _, name = table.rpartition(".")
    return f"{unquote(spark.catalog.getDatabase(database).locationUri)}/{name}.loads"


def _list_load_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """Return all load folders, including incomplete ones, keyed by load number in ascending order."""
    folder = _table_folder(spark, table)
    matches = filter(
        None, (re.fullmatch(r"load-(\d+)", name) for name in list_names(spark, folder))
    )
    return dict(sorted((int(match[1]), f"{folder}/{match[0]}") for match in matches))
