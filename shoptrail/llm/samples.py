"""Bounded samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows, choosing those with the lowest hashes of `key`.

    A pre-filter keeps about twice that many, so that no task receives `max_rows` rows from every partition.
    """
    hash_fraction = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(hash_fraction * df.count() <= 2 * max_rows)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )
