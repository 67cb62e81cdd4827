"""Markov models of how visitors move between pages."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from shoptrail.functions.counts import total
from shoptrail.operators.actions import hot_session_predicate, filter_session_actions
from shoptrail.operators.skew import lookup_join, salted_join
from shoptrail.operators.timelines import with_lead_rows
from shoptrail.reuse import materialize


def evaluate_next_page_predictions(
    transitions: DataFrame, test_from_second: int
) -> DataFrame:
    """Learn each page's most frequent successor before `test_from_second`, and count prediction hits from then on."""
    is_test = col("to_second") >= test_from_second
    top_successor = F.min(struct(-col("trained"), "to_page", "tested"))
    return (
        transitions.filter(col("to_page").isNotNull())
        .groupBy("from_page", "to_page")
        .agg(
            total("copies", ~is_test).alias("trained"),
            total("copies", is_test).alias("tested"),
        )
        .groupBy("from_page")
        .agg(
            top_successor.alias("best"),
            F.sum("trained").alias("train_count"),
            F.sum("tested").alias("test_count"),
        )
        .filter((col("train_count") > 0) & (col("test_count") > 0))
        .select(
            "from_page",
            col("best.to_page").alias("predicted_page"),
            "test_count",
            col("best.tested").alias("hit_count"),
        )
    )


def count_action_outcomes(actions: DataFrame) -> DataFrame:
    """Count the actions up to each session's first payment by page and outcome.

    The outcome is a payment (`pays`), a transition to `next_page`, or an exit if neither applies.
    """
    is_hot_session = hot_session_predicate(actions)
    is_payment = col("pay_product_ids").isNotNull()
    sort_key = struct("second", "page_id")
    first_payments = (
        filter_session_actions(actions.filter(is_payment))
        .groupBy("session_id")
        .agg(F.min(sort_key).alias("payment"))
    )
    browsing_actions = filter_session_actions(actions.filter(~is_payment)).select(
        "session_id", "second", "page_id"
    )
    session_steps = (
        salted_join(
            browsing_actions, first_payments, ["session_id"], is_hot_session, "left"
        )
        .filter(col("payment").isNull() | (sort_key <= col("payment")))
        .select(*browsing_actions.columns, lit(False).alias("pays"))
        .union(first_payments.select("session_id", "payment.*", lit(True)))
    )
    return (
        with_lead_rows(session_steps, ["session_id"], is_hot_session)
        .groupBy("page_id", "pays", col("next_1.page_id").alias("next_page"))
        .agg(F.sum("copies").alias("copies"))
    )


def compute_payment_probabilities(
    outcomes: DataFrame, pages_per_block: int = 1_000, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the probability that a random walk from each page ends in a payment, given `count_action_outcomes`.

    Uses block Jacobi iteration. Pages are hashed into blocks of about `pages_per_block`, and in each iteration a task
    solves one block's equations using the other blocks' previous values. `undecided` is the probability that the walk
    has not yet been absorbed; it bounds the error, and iteration stops once it is within `tolerance`.
    """
    outcomes = materialize(outcomes, "page-outcomes")
    pages = materialize(
        outcomes.groupBy("page_id").agg(total("copies").alias("action_count")), "pages"
    )
    n_blocks = max(1, math.ceil(pages.count() / pages_per_block))
    # Drop self-loops, which only delay the outcome.
    without_self_loops = outcomes.filter(~col("next_page").eqNullSafe(col("page_id")))
    equations = without_self_loops.withColumn(
        "block", pmod(xxhash64("page_id"), lit(n_blocks))
    )

    def solve_block(block: pa.Table) -> pa.Table:
        page_ids, row_indices = np.unique(block["page_id"], return_inverse=True)
        col_indices = (
            pc.index_in(block["next_page"], pa.array(page_ids)).fill_null(-1).to_numpy()
        )
        counts = block["copies"].to_numpy()
        in_block = col_indices >= 0
        matrix = np.diag(np.bincount(row_indices, counts))
        matrix[row_indices[in_block], col_indices[in_block]] = -counts[in_block]
        pay_probs, undecided_probs = (
            block[name].fill_null(0).to_numpy() * ~in_block
            for name in ("chance", "undecided")
        )
        rhs = [
            np.bincount(row_indices, counts * values)
            for values in (pay_probs + block["pays"].to_numpy(), undecided_probs)
        ]
        pay_probs, undecided_probs = (
            np.linalg.solve(matrix, np.column_stack(rhs)).clip(0, 1).T
        )
        return pa.table(
            {"next_page": page_ids, "chance": pay_probs, "undecided": undecided_probs}
        )

    state = pages.select(
        col("page_id").alias("next_page"),
        lit(0.0).alias("chance"),
        lit(1.0).alias("undecided"),
    )
    while not state.filter(col("undecided") > tolerance).isEmpty():
        blocks_with_state = lookup_join(equations, state, "next_page", "left").groupBy(
            "block"
        )
        next_state = blocks_with_state.applyInArrow(
            solve_block, "next_page bigint, chance double, undecided double"
        )
        state = materialize(next_state, "chances")
    return pages.join(
        state.drop("undecided").toDF("page_id", "pay_probability"), "page_id"
    )
