"""Helpers for epoch timestamps. All times are UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    substring,
    timestamp_add,
    unix_seconds,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# The 1-based start position and length of each label within `yyyy-MM-dd HH:mm:ss`.
_LABEL_SUBSTRING_RANGES = {
    "second": (1, 19),
    "minute": (1, 16),
    "hour": (1, 13),
    "day": (1, 10),
    "clock": (12, 5),
}


def parse_action_time(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` string to epoch seconds. Returns null for malformed or invalid times."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(text.rlike(_ACTION_TIME_SHAPE), unix_seconds(timestamp))


def epoch_seconds(timestamp: str) -> int:
    """Convert a job parameter such as `2024-03-08` or `2024-03-08 12:00:00` to epoch seconds."""
    return int(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp())


def format_time(seconds: Column, grain: str = "second") -> Column:
    """Format epoch seconds at `second`, `minute`, `hour` or `day` grain, or as `HH:mm` for `clock`."""
    timestamp = timestamp_add(
        "SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return substring(timestamp.cast("string"), *_LABEL_SUBSTRING_RANGES[grain])


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide `value` by `divisor` using integer arithmetic."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a date."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def duration_ms(start_seconds: Column, end_seconds: Column) -> Column:
    """Return the milliseconds between two timestamps given in epoch seconds."""
    return (end_seconds - start_seconds) * SECOND_MS
