"""String expressions for id lists, composite keys, search keywords and dashboard JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    create_map,
    lower,
    map_from_arrays,
    regexp_replace,
    split,
    to_json,
    transform,
    trim,
    when,
)


def split_ids(joined: Column) -> Column:
    """Split a comma-separated id list and drop empty elements. Ids are not trimmed or deduplicated."""
    return array_remove(split(joined, ","), "")


def exact_long(text: Column) -> Column:
    """Cast `text` to long only if it is in canonical decimal form: `7` gives 7, while `07` and ` 7` give null."""
    number = text.try_cast("long")
    return when(number.cast("string") == text, number)


def composite_key(separator: str, *parts: Column | str) -> Column:
    """Concatenate key columns. For output only: parts may contain the separator, so group by the original columns."""
    return concat_ws(separator, *parts)


def normalize_keyword(typed: Column) -> Column:
    """Lowercase a search query, then collapse and trim its whitespace."""
    return trim(regexp_replace(lower(typed), r"[ \t\r\n]+", " "))


def counts_to_json(entries: Column, shape: str = "object") -> Column:
    """Serialize an array of structs with fields `label` and `count` as compact JSON, preserving their order.

    The `object` shape is `{"7":52,"12":9}` and the `array` shape is `[{"7":52},{"12":9}]`.
    """
    if shape == "object":
        return to_json(map_from_arrays(entries["label"], entries["count"]))
    if shape == "array":
        return to_json(
            transform(entries, lambda entry: create_map(entry["label"], entry["count"]))
        )
    raise ValueError(f"shape must be 'object' or 'array', not {shape!r}")
