"""Test market basket analysis against brute-force counts."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations
from random import Random

import pytest

from shoptrail.operators.baskets import (
    mine_association_rules,
    distinct_baskets,
    find_heavy_hitters,
    top_cooccurring_items,
)
from tests.comparison import assert_rows_equal
from tests.rows import make_df


def make_baskets(spark, orders):
    return distinct_baskets(
        make_df(spark, "ids string", [(order,) for order in orders]), "ids"
    )


def to_item_sets(orders):
    return [
        items for order in orders if (items := set((order or "").split(",")) - {""})
    ]


def generate_orders(count, items, sizes):
    rng = Random(count)
    orders = [
        ",".join(str(rng.randrange(items)) for _ in range(rng.choice(sizes)))
        for _ in range(count)
    ]
    return [
        *orders,
        *orders[:8],
        *(f"hot,{order}" for order in orders[: count // 2]),
        None,
        "",
        ",",
        "1, 1,é,1,,",
        " 1,é",
    ]


@pytest.mark.parametrize(
    ("session", "block_items"), [("spark", 4_000_000), ("strained", 600)]
)
def test_top_cooccurring_items_match_brute_force(request, session, block_items):
    orders = generate_orders(150, items=120, sizes=[1, 2, 2, 3, 3, 5, 60])
    pair_counts = Counter(
        pair for items in to_item_sets(orders) for pair in permutations(items, 2)
    )
    expected, ranks = [], Counter()
    for (item, other), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        if count >= 2 and ranks[item] <= 5:
            expected.append((item, other, count, ranks[item]))
    assert_rows_equal(
        top_cooccurring_items(
            make_baskets(request.getfixturevalue(session), orders),
            block_items=block_items,
        ),
        expected,
    )


def test_low_support_item_is_heavy_hitter_when_its_baskets_exceed_block_size(spark):
    orders = [f"{i},x{i}" for i in range(5_000)] + [f"rare,y{i}" for i in range(51)]
    (item_hash,) = spark.sql("SELECT xxhash64('rare')").first()
    assert [
        find_heavy_hitters(make_baskets(spark, orders), block_items)
        for block_items in (100, 102)
    ] == [[item_hash], []]


def test_large_duplicate_order_avoids_pair_explosion(spark):
    items = [f"{i:05}" for i in range(30_000)]
    cooccurrence_df = top_cooccurring_items(
        make_baskets(spark, [",".join(items)] * 2 + ["00000,29999"]), k=2
    )
    assert cooccurrence_df.count() == 2 * len(items)
    assert_rows_equal(
        cooccurrence_df.filter("anchor IN ('00000', '12345')"),
        [
            ("00000", "29999", 3, 1),
            ("00000", "00001", 2, 2),
            ("12345", "00000", 2, 1),
            ("12345", "00001", 2, 2),
        ],
    )


def test_oversized_block_is_counted_in_batches(spark):
    items = [f"{i:04}" for i in range(3_500)]
    cooccurrence_df = top_cooccurring_items(
        make_baskets(spark, [",".join(items), ",".join(items[1:])]), k=1
    )
    assert_rows_equal(
        cooccurrence_df,
        [(item, "0002" if item == "0001" else "0001", 2, 1) for item in items[1:]],
    )


def test_association_rules_match_brute_force(spark):
    orders = generate_orders(120, items=14, sizes=[1, 2, 3, 4, 30])
    baskets = to_item_sets(orders)
    support = Counter(
        subset
        for items in baskets
        for size in (1, 2, 3)
        for subset in combinations(sorted(items), size)
    )
    expected = []
    for itemset, count in support.items():
        for consequent in (
            itemset if len(itemset) > 1 and count * 8 >= len(baskets) else ()
        ):
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = count / support[antecedent]
            if confidence >= 0.5:
                expected.append(
                    (
                        ",".join(antecedent),
                        consequent,
                        count,
                        confidence,
                        confidence * len(baskets) / support[consequent,],
                    )
                )
    assert {rule[0].count(",") for rule in expected} == {0, 1}
    assert_rows_equal(
        mine_association_rules(make_baskets(spark, orders), Fraction(1, 8), 0.5),
        expected,
    )
