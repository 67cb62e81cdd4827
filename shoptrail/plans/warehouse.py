"""Warehouse loads and data quality checks for the action log and its dimension tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shoptrail.folders import create_scratch_folder
from shoptrail.operators import actions, audits
from shoptrail.plans.common import (
    DEFAULT_CONDITIONS,
    DEFAULT_TASK_ID,
    KIND_SQL,
    SECOND_DELIVERY_START,
    timed_sql,
)
from shoptrail.plans.report import OFFLINE_REPORT_SQL
from shoptrail.report import OfflineReport
from shoptrail.reuse import write_and_read
from shoptrail.sinks.catalog import (
    WAREHOUSE_TABLES,
    create_database,
    load_warehouse,
    open_database,
)
from shoptrail.sinks.deliveries import ActionArchive, SessionTable
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.tables import read_actions, read_table, scan_table


def _create_scratch_database(spark: SparkSession) -> str:
    database = f"shoptrail_{uuid.uuid4().hex}"
    create_database(spark, database, create_scratch_folder(spark, "warehouse"))
    return database


def _read_input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}


def warehouse_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the action log and dimension tables in the catalog, and profile every loaded column.

    If `database` is omitted, a scratch database is created.
    """
    database = database or _create_scratch_database(spark)
    load_warehouse(spark, _read_input_tables(spark, data_dir), database)
    profiles = [
        audits.profile_columns(scan_table(spark, database, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.union, profiles)


WAREHOUSE_LOAD_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {table}"
    for table in WAREHOUSE_TABLES
    for column in (field.split()[0] for field in SCHEMAS[table].split(","))
)


def warehouse_to_report(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a partial load, a full reload and a report that reads only the catalog, each in its own Spark session.

    Return the row counts of the four loaded tables and the control totals of the five result tables.
    """
    database, folder = database or _create_scratch_database(
        spark
    ), output or create_scratch_folder(spark, "report")
    load_spark, reload_spark, report_spark = (spark.newSession() for _ in range(3))
    partial_tables = {
        "user_visit_action": read_actions(load_spark, data_dir).filter(
            col("action_date") < SECOND_DELIVERY_START
        )
    }
    load_warehouse(
        load_spark, _read_input_tables(load_spark, data_dir) | partial_tables, database
    )
    load_warehouse(reload_spark, _read_input_tables(reload_spark, data_dir), database)
    task_id = OfflineReport(report_spark, folder).run_on_database(
        database, DEFAULT_CONDITIONS, DEFAULT_TASK_ID
    )

    open_database(spark, database)
    tables = {name: scan_table(spark, database, name) for name in WAREHOUSE_TABLES}
    row_counts = [
        df.agg(lit(name), count("*"), lit(None)) for name, df in tables.items()
    ]
    totals_df = OfflineReport(spark, folder).control_totals(task_id).drop("task_id")
    return reduce(
        DataFrame.union,
        row_counts,
        totals_df.withColumnRenamed("result_table", "table_name"),
    )


WAREHOUSE_TO_REPORT_SQL = "\nUNION ALL ".join(
    [
        f"SELECT result_table AS table_name, row_count, total FROM {OFFLINE_REPORT_SQL}",
        *(
            f"SELECT '{table}', count(*), NULL FROM {table}"
            for table in WAREHOUSE_TABLES
        ),
    ]
)


def action_validation(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Split the log into valid and quarantined actions, and count rows per day and verdict.

    Rows are written unchanged to `checked_actions` in `output`, partitioned by verdict; valid rows are under
    `verdict=ok`. With `strict`, an invalid timestamp fails the job.
    """
    validated_df = actions.validate_actions(
        read_actions(spark, data_dir), read_table(spark, data_dir, "user_info"), strict
    )
    path = f"{output or create_scratch_folder(spark, 'validation')}/checked_actions"
    return actions.count_validation_results(
        write_and_read(validated_df, path, divided_by="verdict")
    )


ACTION_VALIDATION_SQL = f"""
WITH {timed_sql(required="action_time")}, different AS (
    SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL
)
SELECT action_date,
       CASE WHEN session_id IS NULL THEN 'no_session'
            WHEN action_time IS NULL OR action_time NOT IN (SELECT action_time FROM timed) THEN 'bad_time'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN user_id NOT IN (SELECT user_id FROM user_info) THEN 'unknown_user'
            ELSE 'ok' END AS verdict,
       sum(copies)::BIGINT AS row_count, count(*) AS distinct_count
FROM different
GROUP BY action_date, verdict
"""


def hourly_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders, payments and other actions per hour."""
    return actions.count_hourly_actions_by_kind(read_actions(spark, data_dir))


HOURLY_ACTION_MIX_SQL = f"""
WITH {timed_sql(required="action_time")}, classified AS (
    SELECT CASE WHEN action_time IN (SELECT action_time FROM timed) THEN left(action_time, 13) END AS action_hour,
           {KIND_SQL} AS kind
    FROM user_visit_action
)
SELECT action_hour, count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'order') AS order_count,
       count(*) FILTER (kind = 'pay') AS pay_count, count(*) FILTER (kind = 'other') AS other_count
FROM classified
GROUP BY ALL
"""


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreign keys in the action log that a join to each dimension would drop or fan out."""
    return audits.dimension_audit(
        *(read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES)
    )


DIMENSION_AUDIT_SQL = """
WITH sources (source_column, dimension) AS (
    VALUES ('user_id', 'user'), ('city_id', 'city'), ('click_product_id', 'product'),
           ('order_product_ids', 'product'), ('pay_product_ids', 'product')
), used (source_column, id) AS (
    SELECT 'user_id', user_id::VARCHAR FROM user_visit_action
    UNION ALL SELECT 'city_id', city_id::VARCHAR FROM user_visit_action
    UNION ALL SELECT 'click_product_id', nullif(click_product_id, -1)::VARCHAR FROM user_visit_action
    UNION ALL SELECT 'order_product_ids', unnest(string_split(order_product_ids, ',')) FROM user_visit_action
    UNION ALL SELECT 'pay_product_ids', unnest(string_split(pay_product_ids, ',')) FROM user_visit_action
), known (dimension, id, matches) AS (
    SELECT 'user', user_id::VARCHAR, count(*) FROM user_info GROUP BY user_id
    UNION ALL SELECT 'city', city_id::VARCHAR, count(*) FROM city_info GROUP BY city_id
    UNION ALL SELECT 'product', product_id::VARCHAR, count(*) FROM product_info GROUP BY product_id
)
SELECT source_column, count(id) AS reference_count, count(id) FILTER (matches IS NULL) AS unknown_count,
       count(DISTINCT id) FILTER (matches IS NULL) AS unknown_ids, count(id) FILTER (matches > 1) AS ambiguous_count
FROM sources
LEFT JOIN (SELECT * FROM used WHERE id <> '') USING (source_column)
LEFT JOIN known USING (dimension, id)
GROUP BY ALL
"""


def _split_into_deliveries(
    spark: SparkSession, data_dir: str, split_date: str
) -> list[DataFrame]:
    actions_df = read_actions(spark, data_dir)
    is_first_delivery = col("action_date") < split_date
    return [actions_df.filter(is_first_delivery), actions_df.filter(~is_first_delivery)]


def action_incremental_load(
    spark: SparkSession,
    data_dir: str,
    split_date: str = SECOND_DELIVERY_START,
    output: str | None = None,
) -> DataFrame:
    """Load the log in two deliveries into a deduplicated table partitioned by event day, including late arrivals."""
    archive = ActionArchive(spark, output or create_scratch_folder(spark, "archive"))
    for prefix, delivery_df in zip(
        ("before", "from"),
        _split_into_deliveries(spark, data_dir, split_date),
        strict=True,
    ):
        archive.load(delivery_df, f"{prefix}-{split_date}")
    return archive.daily_counts()


ACTION_INCREMENTAL_LOAD_SQL = f"""
WITH {timed_sql(required="action_time")}
SELECT left(action_time, 10) AS event_day, count(*) AS row_count,
       count(*) FILTER (action_date > left(action_time, 10)) AS late_count, count(DISTINCT session_id) AS session_count
FROM (SELECT DISTINCT * FROM timed)
GROUP BY ALL
"""


def session_table_merge(
    spark: SparkSession,
    data_dir: str,
    split_date: str = SECOND_DELIVERY_START,
    output: str | None = None,
) -> DataFrame:
    """Build a session table from one delivery, merge in a second, and return each session with its change type."""
    table = SessionTable(
        spark, f"{output or create_scratch_folder(spark, 'sessions')}/sessions"
    )
    for delivery_number, delivery_df in enumerate(
        _split_into_deliveries(spark, data_dir, split_date)
    ):
        table.merge(delivery_df, delivery_number)
    return table.read()


SESSION_TABLE_MERGE_SQL = f"""
WITH {timed_sql()}
SELECT session_id, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS step_length,
       CASE WHEN max(action_date) < '{SECOND_DELIVERY_START}' THEN 'kept'
            WHEN min(action_date) < '{SECOND_DELIVERY_START}' THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM timed
GROUP BY session_id
"""
