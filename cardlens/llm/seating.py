"""Block Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given the rest of the seating, the ``c`` customers of a dish occupy ``t`` tables with probability
proportional to ``S(c, t) * odds ** t``. ``S`` is the generalised Stirling number, the total weight
of their seating arrangements at ``t`` tables (Teh, 2006), and ``odds`` is the new-table weight:
``(strength + discount * restaurant_tables) * parent_probability``.
"""

import numpy as np

# Largest customer count with tabulated Stirling numbers. Above it, the asymptotic law is close.
TABULATED_CUSTOMERS = 512


def sample_table_counts(
    customers: np.ndarray, odds: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count for each dish, between 1 and its customer count."""
    table_counts = np.ones(len(customers), np.int64)
    log_stirling = _log_stirling(
        min(TABULATED_CUSTOMERS, customers.max(initial=1)), discount
    )
    upper = 1
    while upper < log_stirling.shape[1]:
        lower = upper + 1
        upper = min(2 * upper, log_stirling.shape[1])
        dishes = np.flatnonzero((customers >= lower) & (customers <= upper))
        weights = log_stirling[customers[dishes], :upper] + np.outer(
            np.log(odds[dishes]), range(upper)
        )
        weights = np.exp(weights - weights.max(axis=1, keepdims=True)).cumsum(axis=1)
        table_counts[dishes] += (
            weights < rng.random((len(dishes), 1)) * weights[:, -1:]
        ).sum(axis=1)
    is_large = customers > TABULATED_CUSTOMERS
    table_ratio = _saddle_point_share(customers[is_large], odds[is_large], discount)
    table_counts[is_large] += rng.binomial(customers[is_large] - 1, table_ratio)
    return table_counts


def _log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` at ``[c, t - 1]`` by recurrence: a customer joins or adds a table."""
    log_stirling = np.full((max_customers + 1, max_customers), -np.inf)
    log_stirling[1, 0] = 0
    for c in range(1, max_customers):
        current_row = log_stirling[c, :c]
        next_row = log_stirling[c + 1]
        next_row[:c] = current_row + np.log(c - discount * np.arange(1, c + 1))
        next_row[1 : c + 1] = np.logaddexp(next_row[1 : c + 1], current_row)
    return log_stirling


def _saddle_point_share(
    customers: np.ndarray, odds: np.ndarray, discount: float
) -> np.ndarray:
    """Return tables per customer at the generating function's saddle point ``z = 1 - exp(-y)``."""
    target = np.log(customers / odds)
    low = np.full(len(customers), 1e-30)
    high = np.full(len(customers), 1e6)
    for _ in range(50):
        y = np.sqrt(low * high)
        below_target = np.log(-np.expm1(-y)) + (1 - discount) * y < target
        low = np.where(below_target, y, low)
        high = np.where(below_target, high, y)
    return np.minimum(1, -np.expm1(-discount * y) * odds / (discount * customers))
