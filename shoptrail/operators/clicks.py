"""The wire format of an ad click: `ts area city user_id ads_id`, with single spaces and `ts` in epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    raise_error,
    split,
    unix_millis,
    when,
)

from shoptrail.functions.text import composite_key
from shoptrail.functions.times import epoch_ms_to_date

CLICK_FIELDS = ("ts", "area", "city", "user_id", "ads_id")

_FIVE_FIELDS_PATTERN = r"^[^ ]++ [^ ]++ [^ ]++ [^ ]++ [^ ]"
_CLICK_LINE_PATTERN = r"^[0-9]{1,13} [^ ]++ [^ ]++ [^ ]++ [^ ]"


def is_valid_click() -> Column:
    """Check whether `log_line` starts with five non-empty fields, the first being 1 to 13 digits."""
    return col("log_line").rlike(_CLICK_LINE_PATTERN)


def line_status() -> Column:
    """Return `ok` if `log_line` is a valid click, otherwise `bad_ts` or `missing_field`."""
    return (
        when(is_valid_click(), "ok")
        .when(col("log_line").rlike(_FIVE_FIELDS_PATTERN), "bad_ts")
        .otherwise("missing_field")
    )


def parse_ad_clicks(records: DataFrame, strict: bool = False) -> DataFrame:
    """Keep valid click records, adding the five parsed fields and `click_day`. Extra fields are ignored.

    With `strict`, a malformed line fails the job. Supports batch and streaming input.
    """
    is_valid = is_valid_click()
    if strict:
        is_valid = when(is_valid, True).otherwise(
            raise_error(format_string("not an ad click: %s", "log_line"))
        )
    # The generator blocks predicate pushdown, so downstream filters on the fields do not split the line again.
    tokens = explode(array(split("log_line", " ", len(CLICK_FIELDS) + 1)))
    ts = col("_pieces")[0].cast("long")
    string_fields = [
        col("_pieces")[index].alias(name)
        for index, name in enumerate(CLICK_FIELDS)
        if name != "ts"
    ]
    return (
        records.filter(is_valid)
        .withColumn("_pieces", tokens)
        .select(
            *records.columns,
            ts.alias("ts"),
            epoch_ms_to_date(ts).cast("string").alias("click_day"),
            *string_fields,
        )
    )


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the malformed records, unchanged, with the rejection reason in `status`."""
    return records.withColumn("status", line_status()).filter(col("status") != "ok")


def encode_clicks(clicks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Serialize each click as a message in the `value` column, followed by `passthrough_columns`."""
    return clicks.select(
        composite_key(" ", *CLICK_FIELDS).alias("value"), *passthrough_columns
    )


def arrival_ms() -> Column:
    """Return the time a record was appended to the topic, in whole epoch milliseconds."""
    return unix_millis("arrived_at")
