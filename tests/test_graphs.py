"""Test the iterative graph jobs against in-memory reference solutions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby, pairwise, zip_longest
from operator import itemgetter

import numpy as np
import pytest

from shoptrail.models.navigation import compute_payment_probabilities
from shoptrail.operators.graphs import connected_components, hop_distances, pagerank
from shoptrail.plans.common import timed_sql
from shoptrail.plans.pages import page_payment_probability
from shoptrail.plans.products import product_click_distance, product_importance
from shoptrail.plans.users import linked_accounts
from tests.comparison import assert_rows_equal, query_duckdb
from tests.rows import make_df


@pytest.fixture(
    params=[("spark", "small_shop"), ("strained", "awkward_shop")], ids=itemgetter(1)
)
def shop(request):
    return tuple(map(request.getfixturevalue, request.param))


def load_sessions(data_dir, columns, where="true"):
    rows = query_duckdb(
        data_dir,
        f"WITH {timed_sql()} SELECT session_id, sec, {columns} FROM timed WHERE {where}",
    )
    return [
        [row[2:] for row in actions]
        for _, actions in groupby(sorted(rows), itemgetter(0))
    ]


def count_clicks_and_transitions(data_dir):
    sessions = load_sessions(data_dir, "click_product_id", "click_product_id <> -1")
    clicks = Counter(product for actions in sessions for (product,) in actions)
    return clicks, Counter(
        (a, b) for actions in sessions for (a,), (b,) in pairwise(actions) if a != b
    )


def exact_pagerank(nodes, transitions):
    weights = np.array(
        [[transitions.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def assert_scores_close(scores_df, expected):
    actual = dict(scores_df.collect())
    assert actual.keys() == expected.keys()
    assert sum(abs(actual[node] - score) for node, score in expected.items()) <= 1e-7


def test_product_importance_matches_exact_pagerank(shop):
    clicks, transitions = count_clicks_and_transitions(shop[1])
    assert_scores_close(
        product_importance(*shop), exact_pagerank(list(clicks), transitions)
    )


def test_pagerank_redistributes_dangling_node_scores(spark):
    transitions = {(0, 1): 3, (0, 2): 1, (1, 2): 1, (1, 0): 1}
    edges_df = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, weight) for edge, weight in transitions.items()],
    )
    assert_scores_close(
        pagerank(spark.range(4).toDF("node"), edges_df),
        exact_pagerank(range(4), transitions),
    )


def test_click_distances_match_breadth_first_search(shop):
    clicks, transitions = count_clicks_and_transitions(shop[1])
    distances = {min(clicks, key=lambda product: (-clicks[product], product)): 0}
    while frontier := {
        b: distances[a] + 1
        for a, b in transitions
        if a in distances and b not in distances
    }:
        distances |= frontier
    assert_rows_equal(
        product_click_distance(*shop),
        [(product, distances.get(product)) for product in clicks],
    )


def test_hop_distances_respect_edge_direction_on_long_chain(spark):
    edges_df = make_df(
        spark, "source bigint, target bigint", [*pairwise(range(15)), (14, 3)]
    )
    assert_rows_equal(
        hop_distances(make_df(spark, "node bigint", [(1,)]), edges_df),
        [(node, node - 1) for node in range(1, 15)],
    )


def test_linked_accounts_match_reference_components(shop):
    users_by_session = defaultdict(set)
    for session_id, user_id in query_duckdb(
        shop[1], "SELECT session_id, user_id FROM user_visit_action"
    ):
        if session_id is not None and user_id is not None:
            users_by_session[session_id].add(user_id)
    groups = []
    for users in users_by_session.values():
        merged = users.union(*(group for group in groups if group & users))
        groups = [merged, *(group for group in groups if not group & users)]
    blacklisted_ids = {
        user_id for (user_id,) in query_duckdb(shop[1], "FROM ad_blacklist")
    }
    expected = [
        (user, min(group), len(group), len(blacklisted_ids & set(map(str, group))))
        for group in groups
        for user in group
    ]
    assert_rows_equal(linked_accounts(*shop), expected)


def test_connected_components_on_long_chain_and_star(spark):
    edges = [
        *pairwise(range(1_000)),
        *((-1, -leaf) for leaf in range(2, 300)),
        (5_000, 5_000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "source bigint, target bigint", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(-299, 0)),
        set(range(1_000)),
    ]


def test_payment_probabilities_are_fixed_point_of_observed_transitions(shop):
    result = page_payment_probability(*shop).collect()
    probability_by_page = {row.page_id: row.pay_probability for row in result}
    outcomes = defaultdict(list)
    for actions in load_sessions(shop[1], "page_id, pay_product_ids IS NOT NULL"):
        for (page, is_payment), next_action in zip_longest(actions, actions[1:]):
            outcomes[page].append(
                1.0
                if is_payment
                else probability_by_page[next_action[0]] if next_action else 0.0
            )
            if is_payment:
                break
    assert_rows_equal(
        result,
        [
            (page, len(values), sum(values) / len(values))
            for page, values in outcomes.items()
        ],
    )


@pytest.mark.parametrize("block_pages", [3, 2, 1])
def test_payment_probabilities_are_independent_of_block_size(spark, block_pages):
    outcomes = [
        (1, False, 1, 1_000),
        (1, False, 2, 1),
        (1, False, 3, 3),
        (2, True, None, 3),
        (2, False, 1, 1),
        (3, False, None, 3),
    ]
    outcome_counts_df = make_df(
        spark, "page_id bigint, pays boolean, next_page bigint, copies bigint", outcomes
    )
    assert_rows_equal(
        compute_payment_probabilities(outcome_counts_df, block_pages),
        [(1, 1_004, 0.2), (2, 4, 0.8), (3, 3, 0.0)],
    )
