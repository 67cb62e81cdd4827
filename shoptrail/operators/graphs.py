"""Graph algorithms implemented as iterative joins. Edges have `source` and `target` columns; node ids are integers.

Intermediate results are written to shared storage to truncate the lineage. Outgoing edges of high-degree nodes are
salted; incoming edges are handled by map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stddev_pop,
    when,
    xxhash64,
)

from shoptrail.operators.skew import (
    SALT_COLUMN,
    replicate_hot_rows,
    detect_hot_keys,
    lookup_join,
    salt_facts,
    get_shuffle_partitions,
)
from shoptrail.reuse import cached, checkpoint, fits_broadcast, materialize

ITERATIONS_PER_QUERY = 6


@contextmanager
def along_edges(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare `edges` for repeated joins and yield a function that joins each edge to the state of its source `node`.

    Edges too large to broadcast are repartitioned once and cached, so iterations do not reshuffle the edge table.
    """
    if fits_broadcast(edges):
        yield lambda state: state.withColumnRenamed("node", "source").join(
            broadcast(edges), "source"
        )
        return
    hot = detect_hot_keys(edges, "source")
    join_keys = ["source"] if hot is None else ["source", SALT_COLUMN]
    salted_edges = edges if hot is None else salt_facts(edges, hot)

    with cached(
        salted_edges.repartition(get_shuffle_partitions(edges), *join_keys)
    ) as partitioned_edges:

        def join_edges(state: DataFrame) -> DataFrame:
            source_state = state.withColumnRenamed("node", "source")
            replicated_state = (
                source_state
                if hot is None
                else replicate_hot_rows(
                    source_state, hot, get_shuffle_partitions(edges)
                )
            )
            return partitioned_edges.join(
                replicated_state.hint("shuffle_hash"), join_keys
            )

        # Populate the cache first: the planner only sees its partitioning once it is materialized.
        partitioned_edges.count()
        yield join_edges


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, with an L1 error of at most `tolerance`.

    Dangling nodes distribute their score uniformly, as teleportation does. The scores are therefore proportional to
    the solution of `x = inflow + damping * links * x` for any constant inflow, which avoids a global sum in every
    iteration. Between queries the inflow is reset to the mean loss per node (previous score minus score received),
    which removes the slowest-converging error component. At convergence all nodes have the same loss, so the
    dispersion of the losses bounds the remaining error.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    share = (damping * col("weight") / col("leaving")).alias("share")
    links = lookup_join(edges, out_weights, "source").select("source", "target", share)
    # Zero-weight self-loops keep every node in the state and carry its previous score forward.
    nodes = checkpoint(nodes.select("node"))
    self_loops = nodes.select("node", "node", lit(0.0))
    score = col("score")
    loss = col("previous") - col("received")

    scores = nodes.withColumn("score", lit(1.0))
    inflow = 1 - damping
    with along_edges(materialize(links.union(self_loops), "links")) as join_edges:
        while True:
            for _ in range(ITERATIONS_PER_QUERY):
                scores = (
                    join_edges(scores.select("node", score))
                    .groupBy(col("target").alias("node"))
                    .agg(
                        F.sum(score * col("share")).alias("received"),
                        F.max(when(col("source") == col("target"), score)).alias(
                            "previous"
                        ),
                    )
                    .withColumn("score", inflow + col("received"))
                )
            scores = checkpoint(scores)
            inflow, residual_bound, total_score = scores.agg(
                avg(loss), stddev_pop(loss) * F.count("*"), F.sum(score)
            ).first()
            if total_score is None or 2 * residual_bound <= tolerance * total_score * (
                1 - damping
            ):
                return scores.select("node", (score / lit(total_score)).alias("score"))


def hop_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the hop `distance` to every `node` reachable from `start_nodes`, using unbounded breadth-first search.

    The edges are partitioned once, and each level joins them to the current frontier only.
    """
    visited = frontier = materialize(
        start_nodes.select("node", lit(0).alias("distance")), "frontier"
    )
    with along_edges(edges.select("source", "target")) as join_edges:
        for distance in count(1):
            neighbors = (
                join_edges(frontier.select("node"))
                .select(col("target").alias("node"))
                .distinct()
            )
            unvisited = neighbors.join(visited, "node", "left_anti")
            frontier = materialize(
                unvisited.withColumn("distance", lit(distance)), "frontier"
            )
            if frontier.isEmpty():
                return visited
            visited = visited.union(frontier)
            if distance % ITERATIONS_PER_QUERY == 0:
                visited = materialize(visited, "reached")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another node with its `component`, identified by one of its node ids.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis"): every
    node is merged into the lowest-hash node among itself and its neighbors. The graph shrinks by a constant factor
    per iteration, so even a long chain takes a logarithmic number of iterations.
    """
    mappings = []
    edges = materialize(_to_undirected_edges(edges), "edges")
    while not edges.isEmpty():
        seed = lit(len(mappings))
        source_has_lower_hash = xxhash64(seed, "source") < xxhash64(seed, "target")
        min_hash_node = when(source_has_lower_hash, col("source")).otherwise(
            col("target")
        )
        candidates = edges.select(
            explode(array("source", "target")).alias("node"),
            min_hash_node.alias("offer"),
        )
        representative = min_by("offer", xxhash64(seed, "offer")).alias("component")
        mapping = materialize(candidates.groupBy("node").agg(representative), "merges")
        mappings.append(mapping)
        contracted = _relabel(
            _relabel(edges, "source", mapping, edges), "target", mapping, edges
        )
        edges = materialize(_to_undirected_edges(contracted), "edges")

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels, mapping)
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, skewed_like: DataFrame
) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = lookup_join(df, lookup, column, "left", skewed_like)
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)
