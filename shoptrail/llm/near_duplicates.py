"""Near-duplicate document clustering using ProbMinHash LSH banding and exact verification.

1. Exact duplicates collapse into one node. Nodes whose signatures match in a band share an LSH bucket.
2. Each node in a shared bucket is compared with its pivot (`home`), the most central node it shares a bucket with.
   Nodes similar to their pivot are marked as matched (`settled`). This takes one comparison per node and resolves a
   group of near duplicates of any size.
3. The remaining candidate pairs are also verified exactly. Each pivot's matched and unmatched nodes form separate
   blocks of bounded size. Two blocks that share a bucket are compared in one task, unless both matched the same pivot.
   A task receives only the nodes in those buckets and emits at most one edge per node.
4. The clusters are the connected components of the resulting graph.

Buckets are never capped or collected into a single task, and candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.probminhash import (
    band_keys,
    is_similar,
    merge_similar_groups,
    signatures,
    weighted_shingles,
)
from shoptrail.llm.tasks import SLICE_ROWS, Batches, map_batches, map_groups, slices
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import lookup_join
from shoptrail.reuse import materialize

_NODES_PER_BLOCK = SLICE_ROWS // 4
_EDGE_SCHEMA = "source long, target long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity `s` shares no band with probability `(1 - s ** band_rows) ** bands`: by default 3 in 100,000
    at the threshold, and 1 in 10 billion at 0.9. A block holds about `block_bytes` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 26
    band_rows: int = 5
    block_bytes: int = 2 << 20


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the cluster) and `class_size` for each row of `docs`.

    A cluster is a connected component of texts with similar weighted shingles. Words are runs of letters, digits and
    non-ASCII characters, with A-Z lowercased, and texts are never truncated. A text without words matches only
    identical texts; null is treated as empty. Rows are clustered by text, so duplicate rows share a cluster and count
    toward its size, while an id with two texts may appear in two clusters. `class_id` is null if every id in the
    cluster is null. Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_clusters(docs, config).select(
        "doc_id", col("leader.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one full row with the smallest id per cluster (see `cluster_near_duplicates`)."""
    clusters = _assign_clusters(docs, config)
    is_leader = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("digest") == col("leader.digest")
    )
    leader_keys = clusters.filter(is_leader).select(_row_key(col("digest")))
    return _select_one_row_per_key(docs, materialize(leader_keys, "leaders")).select(
        "row.*"
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id` and text `digest`, with its cluster's representative (`leader`) and `class_size`."""
    texts = docs.select("doc_id", "text")
    hashed_docs = materialize(
        _compute_lsh_buckets(texts, config).withColumn(
            "node", monotonically_increasing_id()
        ),
        "signatures",
    )
    leader = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "node")
    ).alias("leader")
    digest_groups = hashed_docs.groupBy("digest").agg(
        leader, count("*").alias("copies")
    )
    nodes = materialize(digest_groups.withColumn("node", col("leader.node")), "nodes")

    members = _bucket_members(hashed_docs.join(nodes, "node", "left_semi"))
    node_pivots = materialize(
        _assign_pivots(members).join(nodes.select("leader.*"), "node"), "homes"
    )
    candidate_rows = _select_one_row_per_key(
        texts, node_pivots.select(_row_key(col("digest")), "node", "home")
    )
    candidates = materialize(
        candidate_rows.select("node", "home", "row.text"), "candidates"
    )
    pivot_results = materialize(_compare_to_pivots(candidates, config), "placed")
    pivot_edges = (
        pivot_results.filter("settled").select("node", "home").toDF("source", "target")
    )
    components = connected_components(
        pivot_edges.union(
            _find_cross_block_edges(members, pivot_results, candidates, config)
        )
    )

    labelled = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled = materialize(labelled, "components")
    clusters = labelled.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = lookup_join(
        labelled.select("digest", "component"), clusters, "component"
    )
    return lookup_join(
        hashed_docs.select("doc_id", "digest"), clusters_by_digest, "digest"
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 224))


def _row_key(digest: Column) -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("key")


def _select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full `row` of `docs` for each of `keys`. The key includes the id to avoid skew from duplicate texts."""
    rows = docs.select(_row_key(_text_digest()), struct("*").alias("row"))
    return top_k(rows, 1, [lit(0)], per=["key"]).join(
        keys.dropDuplicates(["key"]).hint("shuffle_hash"), "key"
    )


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "text"):
            shingles = weighted_shingles(batch["text"], config.shingle_words)
            keys = band_keys(
                signatures(shingles, config.bands * config.band_rows), config.bands
            )
            has_words = np.diff(shingles.bounds) > 0
            buckets = pa.LargeListArray.from_arrays(
                lengths_to_offsets(has_words * config.bands), keys[has_words].ravel()
            )
            yield [batch["doc_id"], batch["digest"], buckets]

    return map_batches(
        texts.withColumn("digest", _text_digest()),
        compute_buckets,
        "doc_id long, digest binary, buckets array<long>",
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and the bucket size (`count`) for buckets with more than one node."""
    entries = materialize(
        nodes.select("node", explode("buckets").alias("bucket")), "buckets"
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > 1), "shared-buckets"
    )
    return materialize(lookup_join(entries, shared_buckets, "bucket"), "members")


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Assign each node the most central node in its buckets as its pivot (`home`).

    Centrality is the total size of a node's buckets, which tends to be highest for the original of many copies.
    """
    nodes = members.groupBy("node").agg(
        F.sum("count").alias("centrality"), collect_list("bucket").alias("buckets")
    )
    entries = nodes.select(
        explode("buckets").alias("bucket"), struct("centrality", "node").alias("pivot")
    )
    pivots = entries.groupBy("bucket").agg(F.max("pivot").alias("pivot"))
    return (
        lookup_join(members, pivots, "bucket")
        .groupBy("node")
        .agg(F.max("pivot")["node"].alias("home"))
    )


def _compare_to_pivots(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compare_pairs(batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "text", "home_text", max_rows=SLICE_ROWS // 2):
            n_rows, texts = len(batch), pa.concat_arrays(
                [batch["text"], batch["home_text"]]
            )
            shingles = weighted_shingles(texts, config.shingle_words)
            matches_pivot = [
                is_similar(shingles, i, n_rows + i, config.threshold)
                for i in range(n_rows)
            ]
            yield [batch["node"], batch["home"], matches_pivot, batch["size"]]

    pivot_texts = candidates.select(
        col("node").alias("home"), col("text").alias("home_text")
    )
    pairs = lookup_join(candidates, pivot_texts, "home").withColumn(
        "size", octet_length("text")
    )
    return map_batches(
        pairs, compare_pairs, "node long, home long, settled boolean, size long"
    )


def _find_cross_block_edges(
    members: DataFrame,
    pivot_results: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    block_fraction = greatest(
        col("size") / config.block_bytes, lit(1 / _NODES_PER_BLOCK)
    )
    block_counts = pivot_results.groupBy("home", "settled").agg(
        ceil(F.sum(block_fraction)).alias("blocks")
    )
    block = xxhash64("home", "settled", pmod(xxhash64("node"), "blocks")).alias("block")
    matched_pivot = when(col("settled"), col("home")).alias("settled_in")
    node_blocks = lookup_join(pivot_results, block_counts, ["home", "settled"]).select(
        "node", block, matched_pivot
    )
    entries = materialize(
        members.select("node", "bucket").join(node_blocks, "node"), "blocks"
    )

    bucket_blocks = entries.select(
        "bucket",
        col("block").alias("other"),
        col("settled_in").alias("other_settled_in"),
    )
    matches_same_pivot = coalesce(
        col("settled_in") == col("other_settled_in"), lit(False)
    )
    node_block_pairs = lookup_join(entries, bucket_blocks.distinct(), "bucket").filter(
        ~matches_same_pivot
    )
    block_pair_key = xxhash64(
        least("block", "other"), greatest("block", "other")
    ).alias("tile")
    # Nodes on opposite sides are compared. When a block is compared with itself, all nodes are on side 0.
    side = (
        when(col("block") < col("other"), -1)
        .when(col("block") > col("other"), 1)
        .otherwise(0)
    )
    group = coalesce("settled_in", "node").alias("group")
    task_nodes = node_block_pairs.select(
        block_pair_key, "node", side.alias("side"), group
    ).distinct()

    def find_edges(batches: Batches) -> Iterator[list]:
        batch = pa.concat_batches(list(batches))
        sides = batch["side"].to_numpy()
        old_groups = batch["group"].to_numpy()
        if len(batch) > 1:
            shingles = weighted_shingles(batch["text"], config.shingle_words)
            new_groups = merge_similar_groups(
                shingles, old_groups, sides[:, None] == -sides, config.threshold
            )
            yield [
                old_groups[old_groups != new_groups],
                new_groups[old_groups != new_groups],
            ]

    return map_groups(
        task_nodes.join(candidates.select("node", "text"), "node"),
        "tile",
        find_edges,
        _EDGE_SCHEMA,
    )
