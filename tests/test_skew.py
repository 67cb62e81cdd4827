"""Test that skew handling matches naive implementations and distributes hot keys across partitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id, when

from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import detect_hot_keys, lookup_join, salted_join
from shoptrail.operators.timelines import with_lead_rows, with_asof_value
from tests.comparison import assert_rows_equal
from tests.rows import make_df
from tests.running import session_settings

HOT_KEY_PREDICATES = [None, "key = 'a'", "true"]


def make_skewed_df(spark, rows=120_000):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(rows, numPartitions=8).select(
        key.alias("key"), col("id").alias("second")
    )


def max_hot_key_partition_share(rows):
    partition_stats_df = rows.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0), F.max(F.hash(*rows.columns))
    )
    with session_settings(
        rows.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        hot_key_counts = [row[1] for row in partition_stats_df.collect()]
    return max(hot_key_counts) / sum(hot_key_counts)


def test_detects_hot_keys_only_above_skew_threshold(spark):
    df = make_skewed_df(spark)
    assert_rows_equal(
        df.filter(detect_hot_keys(df, "key")).select("key").distinct(), [(0,)]
    )
    assert detect_hot_keys(df, "second") is None
    assert detect_hot_keys(make_skewed_df(spark, rows=9_000), "key") is None


def test_hot_key_is_distributed_across_partitions(strained):
    df = make_skewed_df(strained)
    is_hot_key = detect_hot_keys(df, "key")
    assert max_hot_key_partition_share(df.repartition("key")) == 1
    assert (
        max_hot_key_partition_share(
            lookup_join(df, strained.range(5_000).toDF("key"), "key")
        )
        < 0.51
    )
    assert max_hot_key_partition_share(with_lead_rows(df, ["key"], is_hot_key)) < 0.2
    assert (
        max_hot_key_partition_share(
            with_asof_value(df.withColumn("mark", col("second")), "key", is_hot_key)
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    fact_df = make_df(
        strained,
        "key bigint, n bigint",
        [([1, 1, None, 2, n][n % 5], n % 7) for n in range(200)],
    )
    lookup_df = make_df(
        strained, "key bigint, name string", [(1, "a"), (1, "b"), (None, "c"), (9, "d")]
    )
    assert_rows_equal(
        lookup_join(fact_df, lookup_df, "key", how),
        fact_df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], lit(True), "full")


@pytest.mark.parametrize("ahead", [1, 3])
@pytest.mark.parametrize("hot", HOT_KEY_PREDICATES)
def test_lead_rows_match_sorted_list_reference(spark, hot, ahead):
    rng = Random(ahead)
    seconds = [-1, 0, 1, 59, 60, 61, 200, 3_599, 3_600, 9_000, 90_000]
    rows = [
        (
            rng.choice("aaabc"),
            rng.choice(seconds),
            rng.randint(1, 3),
            rng.choice([1, 1, 2, 6]),
        )
        for _ in range(70)
    ]
    rows.append(("alone", 0, 1, 1))
    timelines = defaultdict(list)
    for key, second, page, copies in sorted(rows):
        timelines[key] += [(second, page)] * copies
    expected = Counter(
        (key, *(events + [None] * ahead)[i : i + ahead + 1])
        for key, events in timelines.items()
        for i in range(len(events))
    )

    events_df = make_df(
        spark, "key string, second bigint, page bigint, copies bigint", rows
    )
    result = with_lead_rows(events_df, ["key"], hot and expr(hot), ahead).collect()
    actual = Counter()
    for key, second, page, copies, *lead_rows, _ in result:
        actual[key, (second, page), *lead_rows] += copies
    assert actual == expected
    assert_rows_equal(
        [row[:3] for row in result if row.opens],
        [(key, *events[0]) for key, events in timelines.items()],
    )


@pytest.mark.parametrize("hot", HOT_KEY_PREDICATES)
def test_asof_value_matches_brute_force_search(spark, hot):
    rng = Random(3)
    seconds = [-1, 0, 299, 300, 301, 900, 2_000, 5_000, 5_001, 8_000]
    rows = [
        (
            rng.choice("aab"),
            rng.choice(seconds),
            rng.choice([None] * 9 + ["x", "y", "z"]),
        )
        for _ in range(60)
    ]
    expected = Counter()
    for key, second, mark in rows:
        candidates = [
            (-ts, value)
            for other_key, ts, value in rows
            if other_key == key and value and ts <= second
        ]
        expected[key, second, mark, min(candidates)[1] if candidates else None] += 1

    events_df = make_df(spark, "key string, second bigint, mark string", rows)
    actual = Counter()
    for row in with_asof_value(events_df, "key", hot and expr(hot)).collect():
        actual[row.key, row.second, row.mark, row.latest_mark] += row.copies
    assert actual == expected


def test_top_k_above_window_group_limit_threshold(spark):
    df = spark.range(9_000, numPartitions=3).withColumn("parity", col("id") % 2)
    top_k_df = top_k(df, 1_200, ["id"], per=["parity"])
    assert_rows_equal(top_k_df, [(n, n % 2, n // 2 + 1) for n in range(2_400)])
