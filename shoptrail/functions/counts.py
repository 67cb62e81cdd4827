"""Aggregation helpers for weighted rows.

Instead of duplicating a row, an operator adds a `copies` column, which downstream operators use as the row's weight.
This prevents row explosion from duplicate profile rows and large bursts of identical actions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_divide, when


def row_weight(df: DataFrame) -> Column:
    """Return the weight of each row as a column named `copies`, defaulting to 1 if `df` has no such column."""
    return (
        col("copies") if "copies" in df.columns else lit(1).cast("long").alias("copies")
    )


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum `amount`, optionally over only the rows matching `condition`. Returns 0 if there is nothing to sum."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(
        F.sum(amount if condition is None else when(condition, amount)), lit(0)
    )


def percent_1dp(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded half up to one decimal place, or 0 if `denominator` is 0."""
    tenths = floor(try_divide(numerator.cast("double"), denominator) * 1000 + 0.5)
    return coalesce(tenths / 10.0, lit(0.0))


def age_band(age: Column) -> Column:
    """Return the lower bound of the 10-year bucket containing `age`."""
    return floor(age / 10) * 10
