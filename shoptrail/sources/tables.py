"""Batch readers. Schemas are declared, so nothing is inferred and a changed type fails the read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptrail.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`: a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the action log."""
    return read_table(spark, data_dir, "user_visit_action")


def scan_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read an input table from the catalog, with its declared columns and types."""
    return spark.table(f"{database}.{name}").to(StructType.fromDDL(SCHEMAS[name]))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame whose plan lets the optimizer eliminate joins and unions with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
