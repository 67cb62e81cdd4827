"""Hot key detection and salted joins for skewed data.

A crawler account or a very long session can make up a large share of a log. Operators distribute these hot keys
across many tasks and use the cheaper standard path for all other keys. Both paths produce the same rows, so which
keys are classified as hot affects only performance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptrail.reuse import estimated_bytes, fits_broadcast

MIN_HOT_ROWS_SETTING = "spark.shoptrail.minHotRows"
"""Spark session config key for the minimum estimated row count at which a key can be treated as hot."""

SALT_COLUMN = "_salt"

_DEFAULT_MIN_HOT_ROWS = 20_000
_SAMPLES_PER_HOT_KEY = 20
_HOT_KEYS_PER_TASK = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the Spark session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_key_hashes(df: DataFrame, *keys: str) -> list[int]:
    """Return the `xxhash64` of every key with more than a quarter of the rows of an average shuffle partition.

    This threshold allows at most four hot keys per shuffle partition, which bounds the rows collected to the driver
    regardless of input size. Key frequencies are estimated in one pass over the key columns, skipped for tiny inputs.
    """
    min_rows = _min_hot_rows(df)
    if estimated_bytes(df.select(*keys)) < min_rows:
        return []
    max_hot_keys = _HOT_KEYS_PER_TASK * get_shuffle_partitions(df)
    sample_counts = (
        df.select(*keys)
        .sample(min(1.0, _SAMPLES_PER_HOT_KEY / min_rows), seed=0)
        .select(xxhash64(*keys).alias("fingerprint"))
        .rollup("fingerprint")
        .count()
        .filter(col("count") >= min(min_rows, _SAMPLES_PER_HOT_KEY))
    )
    top_counts = dict(sample_counts.orderBy(desc("count")).take(max_hot_keys + 1))
    sample_size = top_counts.pop(None, 0)
    return sorted(
        key_hash
        for key_hash, count in top_counts.items()
        if count * max_hot_keys > sample_size
    )


def detect_hot_keys(df: DataFrame, *keys: str) -> Column | None:
    """Return a predicate matching the hot keys of `df`, or None if there are none."""
    hot_hashes = find_hot_key_hashes(df, *keys)
    return xxhash64(*keys).isin(hot_hashes) if hot_hashes else None


def detect_hot_keys_from_counts(
    key_counts: DataFrame, key: str, count_column: str
) -> Column | None:
    """Like `detect_hot_keys`, but use a materialized table of row counts per `key` instead of scanning the data."""
    candidates = key_counts.filter(col(count_column) >= _min_hot_rows(key_counts))
    if candidates.isEmpty():
        return None
    threshold = key_counts.agg(F.sum(count_column)).scalar() / (
        _HOT_KEYS_PER_TASK * get_shuffle_partitions(key_counts)
    )
    hot_hashes = [
        row[0]
        for row in candidates.filter(col(count_column) > threshold)
        .select(xxhash64(key))
        .collect()
    ]
    return xxhash64(key).isin(hot_hashes) if hot_hashes else None


def _min_hot_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, which may have hot keys, to a `lookup` table that has few rows per key but may be large.

    If the lookup is small enough, Spark is left to broadcast it; otherwise the hot keys are salted. If `facts` is
    expensive to compute, pass a cheaper DataFrame with the same skew as `skewed_like` for hot key detection.
    """
    join_keys = [on] if isinstance(on, str) else on
    hot = (
        None
        if fits_broadcast(lookup)
        else detect_hot_keys(facts if skewed_like is None else skewed_like, *join_keys)
    )
    return salted_join(facts, lookup, join_keys, hot, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    hot: Column | None,
    how: str,
) -> DataFrame:
    """Join by salting `hot` fact rows across shuffle partitions and replicating only the hot keys' lookup rows."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if hot is None:
        return facts.join(lookup, join_keys, how)
    return (
        salt_facts(facts, hot)
        .join(
            replicate_hot_rows(lookup, hot, get_shuffle_partitions(facts)),
            [*join_keys, SALT_COLUMN],
            how,
        )
        .drop(SALT_COLUMN)
    )


def salt_facts(facts: DataFrame, hot: Column) -> DataFrame:
    """Salt the `hot` rows by partition id, so that task retries produce the same salt."""
    return facts.withColumn(
        SALT_COLUMN,
        when(hot, spark_partition_id() % get_shuffle_partitions(facts)).otherwise(0),
    )


def replicate_hot_rows(lookup: DataFrame, hot: Column, num_salts: int) -> DataFrame:
    """Replicate each `hot` lookup row once per salt value, for joining to the output of `salt_facts`."""
    return lookup.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), when(hot, num_salts - 1).otherwise(0)))
    )
