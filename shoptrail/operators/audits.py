"""Column profiling and referential integrity checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    nullif,
    struct,
)

from shoptrail.functions.counts import total
from shoptrail.functions.text import split_ids
from shoptrail.sources.schemas import NO_ID


def _add_placeholder_rows(df: DataFrame, column: str, names: list[str]) -> DataFrame:
    """Append an otherwise null row for each of `names`, so that every name appears after grouping by `column`."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(names)).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column. Columns of the same type are aggregated together."""

    def count_values(data_type: str) -> DataFrame:
        unpivoted = df.unpivot(
            [],
            [name for name, dtype in df.dtypes if dtype == data_type],
            "column_name",
            "value",
        )
        return (
            unpivoted.groupBy("column_name", "value")
            .count()
            .withColumn("value", col("value").cast("string"))
        )

    value_counts = reduce(
        DataFrame.union, map(count_values, sorted({dtype for _, dtype in df.dtypes}))
    )
    return (
        _add_placeholder_rows(value_counts, "column_name", df.columns)
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", col("value").isNull()).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )


def dimension_audit(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """For each foreign key in the action log, count the references that a dimension join would drop or duplicate.

    Ids are aggregated before the lookup, so a hot key is joined only once.
    """
    dimensions = {"user_id": users, "product_id": products, "city_id": cities}
    foreign_keys = {
        "user_id": ("user_id", array("user_id")),
        "city_id": ("city_id", array("city_id")),
        "click_product_id": (
            "product_id",
            array(nullif("click_product_id", lit(NO_ID))),
        ),
        "order_product_ids": ("product_id", split_ids(col("order_product_ids"))),
        "pay_product_ids": ("product_id", split_ids(col("pay_product_ids"))),
    }
    id_lists = [
        struct(
            lit(name).alias("source_column"),
            lit(key).alias("key"),
            ids.cast("array<string>").alias("ids"),
        )
        for name, (key, ids) in foreign_keys.items()
    ]
    reference_counts = (
        actions.select(inline(array(*id_lists)))
        .select("source_column", "key", explode("ids").alias("id"))
        .filter(col("id").isNotNull())
        .groupBy("source_column", "key", "id")
        .agg(count("*").alias("uses"))
    )
    dimension_keys = [
        df.select(lit(key).alias("key"), col(key).cast("string").alias("id"))
        for key, df in dimensions.items()
    ]
    match_counts = (
        reduce(DataFrame.union, dimension_keys)
        .groupBy("key", "id")
        .agg(count("*").alias("matches"))
    )
    is_unmatched = col("id").isNotNull() & col("matches").isNull()
    return (
        _add_placeholder_rows(
            reference_counts.join(match_counts, ["key", "id"], "left"),
            "source_column",
            list(foreign_keys),
        )
        .groupBy("source_column")
        .agg(
            total("uses").alias("reference_count"),
            total("uses", is_unmatched).alias("unknown_count"),
            count_if(is_unmatched).alias("unknown_ids"),
            total("uses", col("matches") > 1).alias("ambiguous_count"),
        )
    )
