"""Market basket analysis: item co-occurrence and association rules.

Baskets can contain hundreds of items, so they are never exploded into pairs. They are shuffled as arrays, each with
the `anchors` it is counted for, and each task counts its anchors' co-occurring items (partners) in bounded arrays.
"""

import math
import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from shoptrail.functions.counts import total
from shoptrail.functions.text import split_ids
from shoptrail.operators.ranking import descending_key, top_k
from shoptrail.operators.skew import lookup_join, get_shuffle_partitions
from shoptrail.reuse import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTNER_SCHEMA = "anchor string, partner string, basket_count bigint"
_ITEMS_PER_COUNT_BATCH = 1_000_000
_LARGE_BASKET_THRESHOLD = 1_000


def distinct_baskets(actions: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-empty set of ids in a list column as sorted `items`, with its frequency (`copies`)."""
    items = sort_array(array_distinct(split_ids(col(column))))
    return (
        actions.filter(col(column).rlike("[^,]"))
        .groupBy(array_join(items, ",").alias("basket"))
        .agg(count("*").alias("copies"))
        .select(split("basket", ",").alias("items"), "copies")
    )


def top_cooccurring_items(
    baskets: DataFrame, k: int = 5, min_count: int = 2, block_items: int = 4_000_000
) -> DataFrame:
    """Return the exact top `k` co-occurring items for each item (`anchor`) in `distinct_baskets`.

    Items are hash-partitioned into blocks, whose number scales with the data. Each basket is replicated once to every
    block containing one of its items, and a block emits only the top `k` partners per item. Hot items, whose baskets
    alone exceed `block_items`, are counted map-side and summed afterwards.
    """
    baskets = materialize(baskets.filter(F.size("items") > 1), "baskets")
    size = F.size("items").cast("long")
    shuffle_volume = baskets.agg(
        total(size * least(size, lit(_LARGE_BASKET_THRESHOLD)))
    ).first()[0]
    num_blocks = max(
        get_shuffle_partitions(baskets), math.ceil(shuffle_volume / block_items)
    )
    hot_hashes = find_heavy_hitters(baskets, block_items)

    def get_block_id(item):
        return when(
            ~xxhash64(item).isin(hot_hashes), pmod(xxhash64(item), lit(num_blocks))
        )

    def compute_block_top_k(block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_count_cooccurrences(block, min_count, k))

    counts = (
        baskets.withColumn(
            "block",
            explode(array_distinct(array_compact(transform("items", get_block_id)))),
        )
        .withColumn(
            "anchors",
            F.filter("items", lambda item: get_block_id(item) == col("block")),
        )
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(compute_block_top_k, _PARTNER_SCHEMA)
    )
    if hot_hashes:
        anchored_baskets = baskets.withColumn(
            "anchors", F.filter("items", lambda item: get_block_id(item).isNull())
        )
        counts = counts.union(count_cooccurrences(anchored_baskets, min_count))
    return top_k(counts, k, [descending_key("basket_count"), "partner"], per=["anchor"])


def find_heavy_hitters(baskets: DataFrame, block_items: int) -> list[int]:
    """Return the `xxhash64` of each item whose baskets contain more than `block_items` items in total.

    There is at most one such item per block of shuffle volume.
    """
    item_volumes = (
        baskets.select(explode("items").alias("item"), F.size("items").alias("size"))
        .groupBy("item")
        .sum("size")
    )
    return [
        row[0]
        for row in item_volumes.filter(col("sum(size)") > block_items)
        .select(xxhash64("item"))
        .collect()
    ]


def count_cooccurrences(anchored_baskets: DataFrame, min_count: int) -> DataFrame:
    """Count baskets per anchor and item for a bounded set of `anchors`, keeping counts of at least `min_count`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_cooccurrences(pa.Table.from_batches([batch]))

    return (
        anchored_baskets.filter(F.size("anchors") > 0)
        .select("anchors", "items", "copies")
        .mapInArrow(count_partition, _PARTNER_SCHEMA)
        .groupBy("anchor", "partner")
        .agg(F.sum("basket_count").alias("basket_count"))
        .filter(col("basket_count") >= min_count)
    )


def mine_association_rules(
    baskets: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine rules with one or two antecedent items and one consequent from `distinct_baskets`, with confidence and lift.

    Uses a level-wise search, as in Apriori: prune infrequent items, then use frequent items as anchors, followed by
    frequent pairs. FP-growth cannot cap itemsets at three items, so a few large baskets would make it exponential.
    """
    baskets = materialize(
        baskets.withColumn("basket_id", monotonically_increasing_id()), "baskets"
    )
    total_baskets = baskets.agg(total("copies")).first()[0]
    min_count = math.ceil(total_baskets * min_support)

    basket_items = baskets.select(
        "basket_id", "copies", explode("items").alias("anchor")
    )
    frequent_items = (
        basket_items.groupBy("anchor")
        .agg(F.sum("copies").alias("support"))
        .filter(col("support") >= min_count)
    )
    pruned = (
        lookup_join(basket_items, frequent_items, "anchor", "left_semi")
        .groupBy("basket_id", "copies")
        .agg(sort_array(collect_list("anchor")).alias("items"))
    )
    pruned = materialize(pruned, "frequent-baskets")
    pair_counts = materialize(
        count_cooccurrences(pruned.withColumn("anchors", col("items")), min_count),
        "frequent-pairs",
    )

    frequent_pairs = pair_counts.filter(col("anchor") < col("partner"))
    partners_by_anchor = frequent_pairs.groupBy("anchor").agg(
        collect_list("partner").alias("partners")
    )
    pair_keys = transform(
        array_intersect("partners", "items"),
        lambda partner: concat_ws(",", "anchor", partner),
    )
    by_first_item = pruned.filter(F.size("items") > 2).withColumn(
        "anchor", explode("items")
    )
    by_pair = lookup_join(by_first_item, partners_by_anchor, "anchor").withColumn(
        "anchors", pair_keys
    )
    triple_counts = count_cooccurrences(by_pair, min_count).filter(
        ~array_contains(split("anchor", ","), col("partner"))
    )

    antecedents = frequent_items.union(
        frequent_pairs.select(concat_ws(",", "anchor", "partner"), "basket_count")
    )
    confidence = col("basket_count") / col("support")
    return (
        pair_counts.union(triple_counts)
        .join(antecedents, "anchor")
        .filter(confidence >= min_confidence)
        .join(frequent_items.toDF("partner", "partner_support"), "partner")
        .select(
            col("anchor").alias("antecedent"),
            col("partner").alias("consequent"),
            "basket_count",
            confidence.alias("confidence"),
            (confidence / (col("partner_support") / total_baskets)).alias("lift"),
        )
    )


def _dictionary_encode(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary code of every list element, along with the sorted dictionary."""
    elements = pc.list_flatten(lists)
    dictionary = pc.unique(elements).sort()
    return (
        pc.list_parent_indices(lists).to_numpy(),
        pc.index_in(elements, dictionary).to_numpy().astype(np.int64),
        dictionary,
    )


def _count_cooccurrences(
    baskets: pa.Table, min_count: int = 1, k: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences in batches of anchors, keeping only the top `k` partners per anchor if `k` is set.

    In top-k mode, an anchor's longest basket is binary-searched instead of scanned. Items found in none of the anchor's
    other baskets all tie, so only the first few can reach the top `k`. One very large basket thus takes linear time.
    """
    item_rows, item_codes, item_dictionary = _dictionary_encode(baskets["items"])
    anchor_rows, anchor_codes, anchor_dictionary = _dictionary_encode(
        baskets["anchors"]
    )
    num_items = len(item_dictionary)
    membership_keys = item_rows * num_items + item_codes
    anchor_item_codes = (
        pc.index_in(anchor_dictionary, item_dictionary).fill_null(-1).to_numpy()
    )
    copies = baskets["copies"].to_numpy()
    sizes = np.bincount(item_rows, minlength=len(copies))
    offsets = np.cumsum(sizes) - sizes

    sort_order = np.lexsort((-sizes[anchor_rows], anchor_codes))
    anchor_rows = anchor_rows[sort_order]
    anchor_codes = anchor_codes[sort_order]
    longest_idx = np.searchsorted(anchor_codes, np.arange(len(anchor_dictionary)))
    lengths = sizes[anchor_rows]
    weights = copies[anchor_rows]
    if k:
        lengths[longest_idx], weights[longest_idx] = (
            np.minimum(lengths[longest_idx], k + 1),
            0,
        )

    batch_ids = np.cumsum(lengths)[longest_idx] // _ITEMS_PER_COUNT_BATCH
    for batch in np.split(
        np.arange(len(anchor_rows)), longest_idx[np.flatnonzero(np.diff(batch_ids)) + 1]
    ):
        batch_lengths = lengths[batch]
        item_idx = np.repeat(
            offsets[anchor_rows[batch]] - (np.cumsum(batch_lengths) - batch_lengths),
            batch_lengths,
        ) + np.arange(batch_lengths.sum())
        pair_keys, pair_idx = np.unique(
            np.repeat(anchor_codes[batch], batch_lengths) * num_items
            + item_codes[item_idx],
            return_inverse=True,
        )
        counts = np.bincount(pair_idx, np.repeat(weights[batch], batch_lengths)).astype(
            np.int64
        )
        anchor, partner = np.divmod(pair_keys, num_items)
        if k:
            probe_rows = anchor_rows[longest_idx[anchor]]
            probe_keys = probe_rows * num_items + partner
            counts += copies[probe_rows] * (
                membership_keys.take(
                    np.searchsorted(membership_keys, probe_keys), mode="clip"
                )
                == probe_keys
            )
        keep_idx = np.flatnonzero(
            (counts >= min_count) & (partner != anchor_item_codes[anchor])
        )
        if k:
            keep_idx = keep_idx[np.lexsort((-counts[keep_idx], anchor[keep_idx]))]
            keep_idx = keep_idx[
                np.arange(len(keep_idx))
                - np.searchsorted(anchor[keep_idx], anchor[keep_idx])
                < k
            ]
        columns = [
            anchor_dictionary.take(anchor[keep_idx]),
            item_dictionary.take(partner[keep_idx]),
            pa.array(counts[keep_idx]),
        ]
        yield pa.record_batch(columns, names=["anchor", "partner", "basket_count"])
