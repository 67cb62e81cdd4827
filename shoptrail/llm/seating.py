"""Gibbs sampling of seating arrangements in the hierarchical Pitman-Yor Chinese restaurant process.

In the standard terminology, the customers (observations) of a restaurant (context) sit at tables. Each table serves
one dish (outcome) and is itself a customer of the parent restaurant. Predictions depend only on the customer and table
counts per dish, so a Gibbs step reseats all customers of a dish at once by sampling its table count (Teh, "A Bayesian
interpretation of interpolated Kneser-Ney"; Buntine and Hutter, "A Bayesian view of the Poisson-Dirichlet process").
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

MAX_EXACT_CUSTOMERS = 256
"""Largest customer count for which the distribution over table counts is computed exactly."""


@dataclass(frozen=True)
class PitmanYorPrior:
    """Hyperparameters shared by all restaurants at one level: a `discount` in (0, 1) and a positive `strength`."""

    discount: float
    strength: float

    def new_table_weight(self, tables: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalised weight of backing off to the parent, given a restaurant's table count."""
        return self.strength + self.discount * tables

    def predict(
        self, customers, tables, total_customers, total_tables, parent_probability
    ) -> np.ndarray:
        """Return the predictive probability of a dish from its counts and the restaurant's totals."""
        discounted_count = customers - self.discount * tables
        return (
            discounted_count + self.new_table_weight(total_tables) * parent_probability
        ) / (self.strength + total_customers)


def sample_table_counts(
    customers: np.ndarray,
    other_tables: np.ndarray,
    parent_probability: np.ndarray,
    parent_increment: float,
    prior: PitmanYorPrior,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, given its `customers` and the `other_tables` in its restaurant.

    `parent_probability` is the dish's probability under the parent, excluding the tables being resampled; each table
    adds `parent_increment`. Above `MAX_EXACT_CUSTOMERS` the distribution is narrow and is approximated by a binomial
    centred on its saddle point.
    """
    tables = np.ones(len(customers), np.int64)
    size_bucket = np.ceil(np.log2(np.maximum(customers, 1))).astype(np.int8)

    def next_table_weight(dishes: np.ndarray, num_tables: np.ndarray) -> np.ndarray:
        adjusted_probability = (
            parent_probability[dishes] + parent_increment * num_tables
        )
        return (
            prior.new_table_weight(other_tables[dishes] + num_tables)
            * adjusted_probability
        )

    for exponent in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        dishes, max_tables = np.flatnonzero(size_bucket == exponent), 1 << exponent
        log_weights = _log_stirling_numbers(prior.discount)[1 : max_tables + 1].take(
            customers[dishes], axis=1
        )
        log_weights[1:] += np.cumsum(
            np.log(next_table_weight(dishes, np.arange(1, max_tables)[:, None])), axis=0
        )
        cumulative_weights = np.cumsum(
            np.exp(log_weights - log_weights.max(axis=0)), axis=0
        )
        tables[dishes] += (
            cumulative_weights < rng.random(len(dishes)) * cumulative_weights[-1]
        ).sum(axis=0)

    dishes = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    num_trials = customers[dishes] - 1
    expected_tables = np.ones(len(dishes))
    for _ in range(12):
        expected_tables = _expected_tables(
            num_trials, next_table_weight(dishes, expected_tables), prior.discount
        )
    tables[dishes] += rng.binomial(
        num_trials, np.clip(expected_tables / num_trials, 0, 1)
    )
    return tables


@lru_cache
def _log_stirling_numbers(discount: float) -> np.ndarray:
    """Compute log generalised Stirling numbers (total seating weights), indexed by `[tables, customers]`."""
    log_stirling = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    log_stirling[1, 1] = 0
    for n in range(1, MAX_EXACT_CUSTOMERS):
        tables = np.arange(1, n + 1)
        log_stirling[tables, n + 1] = log_stirling[tables, n] + np.log(
            n - discount * tables
        )
        log_stirling[tables + 1, n + 1] = np.logaddexp(
            log_stirling[tables + 1, n + 1], log_stirling[tables, n]
        )
    return log_stirling


def _expected_tables(
    customers: np.ndarray, weight: np.ndarray, discount: float
) -> np.ndarray:
    """Approximate the expected table count at the saddle point, found by bisection on `log(1 - x)`.

    The generating function for seating arrangements is `exp(weight * (1 - (1 - x) ** discount) / discount)`.
    """
    low = np.full(len(customers), -500.0)
    high = np.zeros(len(customers))
    for _ in range(40):
        mid = (low + high) / 2
        exceeds_target = (
            -weight * np.expm1(mid) * np.exp((discount - 1) * mid) > customers
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    return -weight * np.expm1(discount * low) / discount
