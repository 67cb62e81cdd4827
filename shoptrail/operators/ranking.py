"""Top-k selection that limits each partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)


def descending_key(column: str) -> Column:
    """Return a `top_k` sort key that ranks a numeric column in descending order."""
    return -col(column)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows by ascending `order_by`, overall or in each `per` group, with a 1-based `rank_no`.

    Each partition emits at most `k` rows per group, so a large group is never shuffled to a single task. Spark pushes
    this limit down for a filtered `row_number` up to a threshold; a larger `k` is ranked per partition first.
    """
    if not per:
        return with_rank(df.orderBy(*order_by).limit(k), order_by)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = _top_k_per_group(with_partition_id, k, order_by, [*per, "_part"]).drop(
            "_part"
        )
    return _top_k_per_group(df, k, order_by, per)


def with_rank(limited_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `rank_no` by ascending `order_by`. The input must already be limited to a small number of rows."""
    sorted_rows = sort_array(
        collect_list(struct(*order_by, struct(*limited_df.columns).alias("row")))
    )["row"]
    indexed_df = limited_df.select(posexplode(sorted_rows).alias("place", "row"))
    return indexed_df.select("row.*", (col("place") + 1).alias("rank_no"))


def _top_k_per_group(
    df: DataFrame, k: int, order_by: Sequence[Column | str], per: Sequence[str]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)
