"""Skew-tolerant operators over time-ordered rows that never require all of a key's rows to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from shoptrail.functions.counts import row_weight
from shoptrail.functions.times import floor_to_multiple, floor_div

# Hot keys are sorted per minute. Only boundary rows go on to the hourly pass, and from there to a single task.
_SLICE_SECONDS = (60, 3_600)
_ASOF_SLICE_SECONDS = 300


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in `copies`."""
    columns = [name for name in df.columns if name != "copies"]
    return (
        df.select(*columns, row_weight(df))
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
    )


def with_lead_rows(
    df: DataFrame, keys: Sequence[str], is_hot: Column | None, ahead: int = 1
) -> DataFrame:
    """Attach the next `ahead` rows with the same key to each row, like `lead` over a window.

    All columns except `keys` and `copies` form the sort key, and the first of them must be `second`.
    Adds `next_1` ... `next_<ahead>` (structs of those columns, null past the end) and `opens` (true for the key's
    first row). `copies` counts the occurrences with exactly those lead values. `is_hot` comes from `detect_hot_keys`.
    """
    order_cols = [name for name in df.columns if name not in (*keys, "copies")]
    lead_cols = [f"next_{offset}" for offset in range(1, ahead + 1)]

    def add_leads(steps: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(
            *order_cols, "_copy"
        )
        leads = {
            name: lead(struct(*order_cols), offset).over(window)
            for offset, name in enumerate(lead_cols, 1)
        }
        if "_place" in steps.columns:
            leads = {
                name: coalesce(name, lead_expr) for name, lead_expr in leads.items()
            }
        return steps.withColumns({**leads, "_place": row_number().over(window)})

    if is_hot is None:
        parts = [add_leads(_expand_trailing_duplicates(df, ahead))]
    else:
        parts = [add_leads(_expand_trailing_duplicates(df.filter(~is_hot), ahead))]
        pending = _expand_trailing_duplicates(
            deduplicate_with_counts(df.filter(is_hot)), ahead
        )
        is_boundary = (col("_place") <= ahead) | col(lead_cols[-1]).isNull()
        for slice_seconds in _SLICE_SECONDS:
            with_leads = add_leads(
                pending, floor_to_multiple(col("second"), slice_seconds)
            )
            parts.append(with_leads.filter(~is_boundary))
            pending = with_leads.filter(is_boundary)
        parts.append(add_leads(pending))
    is_first = (col("_place") == 1).alias("opens")
    return reduce(DataFrame.unionByName, parts).select(
        *keys, *order_cols, "copies", *lead_cols, is_first
    )


def _expand_trailing_duplicates(df: DataFrame, ahead: int) -> DataFrame:
    """Explode each row's last `ahead` duplicates, whose lead values differ. Earlier duplicates stay in one row."""
    if "copies" not in df.columns:
        return df.select("*", row_weight(df), lit(0).alias("_copy"))
    start_index = 1 - least("copies", lit(ahead + 1)).cast("int")
    exploded = df.withColumn("_copy", explode(sequence(start_index, lit(0))))
    return exploded.withColumn(
        "copies", when(col("_copy") == -ahead, col("copies") - ahead).otherwise(1)
    )


def with_asof_value(df: DataFrame, key: str, is_hot: Column | None) -> DataFrame:
    """As-of lookup: add `latest_mark`, the key's latest non-null `mark` at or before the row's `second`.

    Ties within a second resolve to the smallest mark. Duplicates may be collapsed, so the result includes `copies`.
    Hot keys are partitioned into time slices, each seeded with the latest mark from the preceding slices.
    """
    sort_key = when(
        col("mark").isNotNull(), struct((-col("second")).alias("age"), "mark")
    )
    combined = (df if is_hot is None else df.filter(~is_hot)).withColumns(
        {"copies": row_weight(df), "_slice": lit(0)}
    )
    if is_hot is not None:
        sliced = deduplicate_with_counts(df.filter(is_hot)).withColumn(
            "_slice", floor_to_multiple(col("second"), _ASOF_SLICE_SECONDS)
        )
        preceding_window = (
            Window.partitionBy(key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_rows = (
            sliced.groupBy(key, "_slice")
            .agg(F.min(sort_key).alias("last"))
            .select(
                key,
                "_slice",
                F.min("last").over(preceding_window)["mark"].alias("mark"),
            )
            .withColumn("second", col("_slice") - 1)
        )
        combined = combined.unionByName(sliced).unionByName(
            seed_rows, allowMissingColumns=True
        )
    latest = F.min(sort_key).over(Window.partitionBy(key, "_slice").orderBy("second"))
    return (
        combined.withColumn("latest_mark", latest["mark"])
        .filter(col("copies").isNotNull())
        .drop("_slice")
    )


def aggregate_gap_buckets(
    df: DataFrame, key: str, time_col: str, item_col: str, gap: int
) -> DataFrame:
    """Aggregate by key, item and time bucket. Buckets are `gap` wide, so none can contain a session boundary."""
    return df.groupBy(key, floor_div(col(time_col), gap).alias("span"), item_col).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("row_count"),
    )


def sessionize_by_gap(cells: DataFrame, key: str, item_col: str, gap: int) -> DataFrame:
    """Sessionize the output of `aggregate_gap_buckets` per key, splitting where inactivity exceeds `gap`.

    Returns `run_no`, `first`, `last`, `row_count` and `item_count` (distinct non-null items). The window processes one
    row per key and bucket, so its size depends on the time range rather than the event volume.
    """
    window = Window.partitionBy(key).orderBy("span")
    is_same_session = col("first") - lag("last").over(window) <= gap
    bucket_sessions = (
        cells.groupBy(key, "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("starts", when(is_same_session, 0).otherwise(1))
        .select(key, "span", F.sum("starts").over(window).cast("int").alias("run_no"))
    )
    return (
        cells.join(bucket_sessions, [key, "span"])
        .groupBy(key, "run_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            count_distinct(item_col).alias("item_count"),
        )
    )
