"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

With discount d and strength theta, a restaurant with T tables has weight gamma(theta/d + T). The
rate is defined here as an auxiliary Gamma(theta/d + T) variable times the dish's probability under
the parent. Dishes are conditionally independent given their rates: the probability that c customers
occupy t tables is proportional to S(c, t) (d * rate)^t, where S is the generalised Stirling number.
"""

import numpy as np

from revisit.llm.arrays import groups

# Use a saddle-point approximation above this customer count.
_MAX_EXACT_CUSTOMERS = 200


def draw_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count, between 1 and its customer count (0 if it has none)."""
    tables = customers.astype(np.int64)
    rates = np.maximum(np.broadcast_to(rates, customers.shape).astype(float), 1e-30)
    stirling = log_stirling(_MAX_EXACT_CUSTOMERS, discount)
    for count, indices in groups(
        np.minimum(customers, _MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
    ):
        if count > _MAX_EXACT_CUSTOMERS:
            tables[indices] = _draw_tables_approx(
                customers[indices], rates[indices], discount, rng
            )
        elif count > 1:
            log_weights = np.outer(
                np.arange(1, count + 1), np.log(discount * rates[indices])
            )
            log_weights += stirling[count, 1 : count + 1, None]
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=0)), axis=0
            )
            draws = rng.random(len(indices)) * cum_weights[-1]
            tables[indices] = 1 + (cum_weights < draws).sum(axis=0)
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t), the log total weight of all seatings of c customers at t tables."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(max_customers):
        existing_table_term = np.full(c + 1, -np.inf)
        table_counts = np.arange(1, c + 1)
        existing_table_term[:-1] = log_s[c, table_counts] + np.log(
            c - discount * table_counts
        )
        log_s[c + 1, 1 : c + 2] = np.logaddexp(log_s[c, : c + 1], existing_table_term)
    return log_s


def _draw_tables_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The number of tables beyond the first is Poisson, conditioned on the table sizes summing to the
    customer count. Exponentially tilting the sizes to match that sum in expectation gives the mean
    and variance of a binomial approximation.
    """
    low = np.full(len(rates), -60.0)
    high = np.full(len(rates), 60.0)
    for _ in range(40):
        mid = (low + high) / 2
        odds = np.exp(mid)
        other_customers = rates * discount * odds * (1 + odds) ** -discount
        exceeds_target = other_customers + (1 - discount) * odds > customers - 1
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = -rates * np.expm1(-discount * np.log1p(odds))
    size_var = other_customers * (1 + (1 - discount) * odds) + (1 - discount) * odds * (
        1 + odds
    )
    trials = np.minimum(
        np.ceil((mean / other_customers) ** 2 * size_var), customers - 1
    )
    return 1 + rng.binomial(trials.astype(np.int64), np.minimum(1, mean / trials))
