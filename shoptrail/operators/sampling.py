"""Sampling without replacement. Rows are ordered by a seeded hash, so samples are deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    row_number,
    substring,
    xxhash64,
)

from shoptrail.functions.times import floor_to_multiple, format_time
from shoptrail.operators.ranking import with_rank, top_k
from shoptrail.operators.sessions import session_details
from shoptrail.operators.skew import lookup_join
from shoptrail.reuse import materialize

SAMPLE_SIZE = 1_000
DEFAULT_SEED = 42


def _uniform_hash(key: str, seed: int) -> Column:
    """Hash `key` to a uniformly distributed value between 0 and 1."""
    return xxhash64(lit(seed).cast("long"), key) / 2.0**64 + 0.5


def sample_exact(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows, or all rows if there are fewer. `draw_no` numbers them by the unique `key`."""
    sampled = df.orderBy(_uniform_hash(key, seed), key).limit(size)
    return with_rank(sampled, [key]).select(
        col("rank_no").alias("draw_no"), *df.columns
    )


def _with_start_hour(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn("hour", floor_to_multiple(col("start_second"), 3_600))


def hourly_quota(summaries: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Compute the `session_count` and proportional `quota` of `size` for each start `hour` (in epoch seconds).

    Each quota is rounded to the nearest integer independently, so quotas may be 0 and need not sum to `size`.
    """
    hourly_counts = (
        _with_start_hour(summaries)
        .groupBy("hour")
        .agg(count("*").alias("session_count"))
    )
    total_sessions = hourly_counts.agg(F.sum("session_count")).scalar()
    quota = floor(col("session_count").cast("double") * size / total_sessions + 0.5)
    return hourly_counts.withColumn("quota", least("session_count", quota))


def sample_sessions(
    actions: DataFrame,
    summaries: DataFrame,
    hot: Column | None,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample about `size` sessions, stratified proportionally by start hour, and return their details.

    `summaries` must be the `session_summaries` of `actions` and is read more than once. Keyword and product
    lists are built only for the sampled sessions.
    """
    hashed_sessions = _with_start_hour(summaries).withColumn(
        "lot", _uniform_hash("session_id", seed)
    )
    sampled = (
        top_k(hashed_sessions, size, ["lot", "session_id"], per=["hour"])
        .join(hourly_quota(summaries, size), "hour")
        .filter(col("rank_no") <= col("quota"))
    )
    sampled_ids = materialize(sampled.select("session_id"), "drawn-sessions")
    details = session_details(
        lookup_join(actions, sampled_ids, "session_id", "left_semi"), hot
    )
    draw_no = row_number().over(Window.partitionBy("start_hour").orderBy("session_id"))
    return details.withColumn(
        "start_hour", substring("start_time", 1, len("yyyy-MM-dd HH"))
    ).select("start_hour", draw_no.alias("draw_no"), *details.columns)


def hourly_quota_report(summaries: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return `hourly_quota` with the hour formatted as a string."""
    start_hour = format_time(col("hour"), "hour").alias("start_hour")
    return hourly_quota(summaries, size).select(start_hour, "session_count", "quota")
