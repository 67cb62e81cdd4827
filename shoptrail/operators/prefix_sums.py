"""Distributed prefix sums over a global ordering, avoiding a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from shoptrail.reuse import materialize

_RANGE_OFFSETS_SCHEMA = pa.schema({"_range": pa.int32(), "_base": pa.int64()})


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_column: str
) -> DataFrame:
    """Add `output_column` with the sum of `weight` over all preceding rows. `order_by` must have no ties.

    Rows are range-partitioned. Only one total per partition is collected to the driver, to compute the offsets;
    running sums are computed within each partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    totals = sorted(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = zip(
        [partition_id for partition_id, _ in totals],
        accumulate([total for _, total in totals], initial=0),
    )
    offsets_table = pa.Table.from_pylist(
        [{"_range": partition_id, "_base": offset} for partition_id, offset in offsets],
        _RANGE_OFFSETS_SCHEMA,
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(
            broadcast(df.sparkSession.createDataFrame(offsets_table)), "_range"
        )
        .withColumn(
            output_column, col("_base") + F.sum(weight).over(running_window) - weight
        )
        .drop("_range", "_base")
    )
