"""Jobs that process the nested JSON bodies of after-sales service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import documents
from shoptrail.sources.tables import read_table

REQUEST_PATHS = {
    "buyer_name": ("buyer", "name"),
    "area_name": ("buyer", "city", "area", "name"),
    "first_product": ("goods", 0, "id"),
    "urgent": ("urgent",),
    "refund_cents": ("refundCents",),
}


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


def json_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the buyer, area, first product, urgency flag and refund amount from each request."""
    return documents.json_path_extract(
        _read_requests(spark, data_dir), "request_id", "body", REQUEST_PATHS
    )


def json_find_key(
    spark: SparkSession, data_dir: str, member: str = "name"
) -> DataFrame:
    """Find all values for the key `member` in each request, at any nesting depth."""
    return documents.json_find_key(
        _read_requests(spark, data_dir), "request_id", "body", member
    )


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each request into one row per leaf value, including nulls."""
    return documents.json_flatten(_read_requests(spark, data_dir), "request_id", "body")


def json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each request to standard JSON, with and without null fields, preserving key order."""
    return documents.json_normalize(
        _read_requests(spark, data_dir), "request_id", "body"
    )


def json_array_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode request bodies that are JSON arrays into one row per element."""
    return documents.json_array_rows(
        _read_requests(spark, data_dir), "request_id", "body"
    )


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequency of each leaf path across all requests."""
    profile = documents.json_path_profile(_read_requests(spark, data_dir), "body")
    return profile.withColumnRenamed("document_count", "request_count")
