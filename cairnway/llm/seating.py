"""Gibbs sampling of per-dish table counts in a Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts. Given the rest of the
model, ``c`` customers of one dish occupy ``t`` tables with probability proportional to
``S(c, t) * rate^t``, where the generalised Stirling number ``S`` sums over all such arrangements
(Teh, 2006).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

TABULATED_CUSTOMERS = 1024

_WEIGHTS_PER_BATCH = 2**18


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resample the number of tables for each dish.

    Sampling is exact up to ``TABULATED_CUSTOMERS``. Larger counts use a binomial approximation
    with the saddle-point mean and variance, so the cost per dish does not grow with its count.
    """
    table_counts = np.ones(len(customer_counts), np.int64)
    rates = np.maximum(rates, 1e-300)
    for width in 2 ** np.arange(1, TABULATED_CUSTOMERS.bit_length()):
        dish_indices = np.flatnonzero(
            (customer_counts > width // 2) & (customer_counts <= width)
        )
        for batch in np.array_split(
            dish_indices, len(dish_indices) * width // _WEIGHTS_PER_BATCH + 1
        ):
            log_weights = log_stirling_numbers(discount)[1 : width + 1].take(
                customer_counts[batch], axis=1
            )
            log_weights += np.arange(width)[:, None] * np.log(rates[batch])
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[batch] += (
                cum_weights < cum_weights[-1] * rng.random(len(batch))
            ).sum(axis=0)
    is_large = customer_counts > TABULATED_CUSTOMERS
    table_counts[is_large] += _sample_additional_tables(
        customer_counts[is_large] - 1, rates[is_large], discount, rng
    )
    return table_counts


@lru_cache(maxsize=2)
def log_stirling_numbers(
    discount: float, limit: int = TABULATED_CUSTOMERS
) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)``, indexed by ``[t, c]``."""
    log_stirling = np.full((limit + 1, limit + 1), -np.inf)
    log_stirling[1, 1] = 0
    for c in range(1, limit):
        prev_row = log_stirling[c, 1 : c + 1]
        next_row = log_stirling[c + 1, 1 : c + 2]
        next_row[:-1] = prev_row + np.log(c - discount * np.arange(1, c + 1))
        next_row[1:] = np.logaddexp(next_row[1:], prev_row)
    return log_stirling.T.copy()


def _sample_additional_tables(
    n_remaining: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first, using the binomial approximation."""
    low = np.full(len(n_remaining), -60.0)
    high = np.log(n_remaining / (1 - discount))
    for _ in range(50):
        mid = (low + high) / 2
        odds = np.exp(mid)
        at_first_table = (1 - discount) * odds
        at_other_tables = rates * odds * (1 + odds) ** -discount
        is_too_high = at_first_table + at_other_tables > n_remaining
        low = np.where(is_too_high, low, mid)
        high = np.where(is_too_high, mid, high)
    mean = -rates / discount * np.expm1(-discount * np.log1p(odds))
    customer_variance = at_other_tables * (1 + at_first_table) + at_first_table * (
        1 + odds
    )
    n_trials = (
        np.ceil((mean / at_other_tables) ** 2 * customer_variance)
        .clip(1, n_remaining)
        .astype(np.int64)
    )
    return rng.binomial(n_trials, np.minimum(mean / n_trials, 1))
