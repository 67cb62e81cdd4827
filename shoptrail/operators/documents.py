"""Leniently parse and flatten a column of nested JSON. A document is readable if it is exactly one object or array."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shoptrail.functions.loose_json import (
    CLOSING,
    OPENING,
    PathStep,
    render_json,
    scalar_text,
    type_name,
    parse_json_items,
)

Path = Sequence[str | int]
"""Object keys and array indices from the document root, such as `("goods", 0, "id")`."""


def json_path_extract(
    df: DataFrame, key: str, column: str, paths: Mapping[str, Path]
) -> DataFrame:
    """Extract the scalar at each named path as a string (null if there is none), along with a `readable` flag."""

    def extract_scalar(path: Path) -> Column:
        target_path = "".join(
            json.dumps([step] if isinstance(step, int) else step, ensure_ascii=False)
            for step in path
        )
        matches = F.filter("items", lambda item: item["path"] == target_path)
        return try_element_at(transform(matches["value"], scalar_text), lit(-1))

    # Keys stay quoted so that paths are unambiguous.
    parsed = parse_json_items(
        df.select(key, column),
        column,
        lambda name, position: coalesce(name, _array_index_segment(position)),
    )
    is_readable = col("items").isNotNull().alias("readable")
    return parsed.select(
        key,
        is_readable,
        *(extract_scalar(path).alias(name) for name, path in paths.items()),
    )


def json_flatten(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return one row per scalar or null, with its `json_path` and `leaf_value`. Empty arrays and objects are omitted."""
    return _explode_leaves(df.select(key, column), column, _path_segment).select(
        key, "json_path", _leaf_value()
    )


def json_find_key(df: DataFrame, key: str, column: str, member_name: str) -> DataFrame:
    """Return the `json_flatten` rows for object members named `member_name`, at any depth."""
    is_match = col("leaf.key") == json.dumps(member_name, ensure_ascii=False)
    return (
        _explode_leaves(df.select(key, column), column, _path_segment)
        .filter(is_match)
        .select(key, "json_path", _leaf_value())
    )


def json_normalize(df: DataFrame, key: str, column: str) -> DataFrame:
    """Render each document as standard JSON, preserving key order.

    `with_nulls` keeps null object members and `without_nulls` drops them.
    """
    non_null_items = F.filter(
        "items", lambda item: item["key"].isNull() | (item["value"] != "null")
    )
    json_columns = render_json(col("items")).alias("with_nulls"), render_json(
        non_null_items
    ).alias("without_nulls")
    return parse_json_items(df.select(key, column), column).select(key, *json_columns)


def json_array_rows(df: DataFrame, key: str, column: str) -> DataFrame:
    """Explode each top-level array into one row per element, with its index, type and standard JSON."""
    arrays = parse_json_items(
        df.select(key, column).filter(col(column).rlike(r"^[ \t\r\n]*\[")), column
    )
    # Depth 1 contains the first item of each element and the array's closing bracket.
    bounds = array_compact(
        transform("items", lambda item, index: when(item["depth"] == 1, index + 1))
    )
    starts, ends = (F.slice(bounds, start, size(bounds) - 1) for start in (1, 2))
    elements = zip_with(
        starts,
        ends,
        lambda start, end: render_json(F.slice("items", start, end - start)),
    )
    return arrays.select(
        key, posexplode(elements).alias("element_no", "element_json")
    ).select(
        key,
        "element_no",
        type_name(col("element_json")).alias("element_type"),
        "element_json",
    )


def json_path_profile(df: DataFrame, column: str) -> DataFrame:
    """Count leaves and the documents containing them per leaf path (ignoring array indices) and leaf type."""
    parsed = parse_json_items(
        df.select(column), column, lambda name, position: _path_segment(name, lit(""))
    )
    typed_paths = transform(
        F.filter("items", _is_leaf),
        lambda leaf: concat(type_name(leaf["value"]), lit(" "), _json_path(leaf)),
    )
    all_and_distinct = posexplode(array("shapes", array_distinct("shapes"))).alias(
        "once", "shapes"
    )
    leaf_type, json_path = (split("shape", " ", 2)[index] for index in (0, 1))
    return (
        parsed.select(typed_paths.alias("shapes"))
        .select(all_and_distinct)
        .select("once", explode("shapes").alias("shape"))
        .groupBy("shape")
        .agg(
            F.sum(1 - col("once")).alias("leaf_count"),
            F.sum("once").alias("document_count"),
        )
        .select(
            json_path.alias("json_path"),
            leaf_type.alias("leaf_type"),
            "leaf_count",
            "document_count",
        )
    )


def _explode_leaves(df: DataFrame, column: str, path_step: PathStep) -> DataFrame:
    leaves = parse_json_items(df, column, path_step).withColumn(
        "leaf", explode(F.filter("items", _is_leaf))
    )
    return leaves.withColumn("json_path", _json_path(col("leaf")))


def _is_leaf(item: Column) -> Column:
    return ~item["value"].isin(*OPENING, *CLOSING)


def _leaf_value() -> Column:
    return scalar_text(col("leaf.value")).alias("leaf_value")


def _json_path(leaf: Column) -> Column:
    return substr(leaf["path"], when(leaf["path"].startswith("."), 2).otherwise(1))


def _path_segment(name: Column, position: Column) -> Column:
    return coalesce(concat(lit("."), scalar_text(name)), _array_index_segment(position))


def _array_index_segment(position: Column) -> Column:
    return concat(lit("["), position.cast("string"), lit("]"))
