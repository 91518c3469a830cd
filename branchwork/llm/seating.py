"""Sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

Conditional on all other variables, c customers occupy t tables with probability proportional to S(c, t) * rate ** t,
where S is the generalised Stirling number for the discount. Predictions depend on a seating arrangement only through
these table counts.
"""

import numpy as np

from branchwork.llm.arrays import run_offsets

# The exact distribution is tabulated up to this customer count. Above it, a saddle-point approximation is accurate enough.
MAX_TABULATED_CUSTOMERS = 64


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw one Gibbs sample of the table count for each customer count and its rate."""
    table_counts = np.minimum(customer_counts, 1)
    rates = np.maximum(rates, 1e-300)
    log_weights = log_stirling(MAX_TABULATED_CUSTOMERS, discount)
    capped_counts = np.minimum(customer_counts, MAX_TABULATED_CUSTOMERS + 1).astype(
        np.uint8
    )
    order = np.argsort(capped_counts, kind="stable")
    for indices in np.split(order, run_offsets(capped_counts[order])[1:-1]):
        num_customers = int(capped_counts[indices[0]]) if len(indices) else 0
        if num_customers > MAX_TABULATED_CUSTOMERS:
            mean, variance = _saddle_point_moments(
                customer_counts[indices], rates[indices], discount
            )
            table_counts[indices] = np.clip(
                np.rint(rng.normal(mean, np.sqrt(variance))),
                1,
                customer_counts[indices],
            )
        elif num_customers > 1:
            logits = log_weights[num_customers, 1 : num_customers + 1, None] + np.outer(
                np.arange(num_customers), np.log(rates[indices])
            )
            cumulative = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            table_counts[indices] = 1 + (
                cumulative < rng.random(len(indices)) * cumulative[-1]
            ).sum(axis=0)
    return table_counts


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t), where S is the total weight of all seating arrangements of c customers at t tables."""
    log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_weights[0, 0] = 0
    for num_customers in range(max_customers):
        table_counts = np.arange(1, num_customers + 1)
        log_weights[num_customers + 1, 1:] = log_weights[num_customers, :-1]
        existing_table_term = log_weights[num_customers, table_counts] + np.log(
            num_customers - discount * table_counts
        )
        log_weights[num_customers + 1, table_counts] = np.logaddexp(
            log_weights[num_customers + 1, table_counts], existing_table_term
        )
    return log_weights


def _saddle_point_moments(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count.

    Tables other than the first customer's follow a Poisson process. Table sizes are exponentially tilted by a factor z
    per customer, with z found by bisection so that the expected total size equals the customer count.
    """
    low = np.full(len(customer_counts), -80.0)
    high = np.full(len(customer_counts), 80.0)
    for _ in range(40):
        mid = (low + high) / 2
        odds = np.exp(mid)
        first_table_customers = (1 - discount) * odds
        other_customers = rates * odds * (1 + odds) ** -discount
        exceeds_target = first_table_customers + other_customers > customer_counts - 1
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    other_tables = -rates * np.expm1(-discount * np.log1p(odds)) / discount
    second_cumulant = other_customers * (
        1 + first_table_customers
    ) + first_table_customers * (1 + odds)
    third_cumulant = other_customers * (
        (1 + first_table_customers) ** 2 + first_table_customers * (1 + odds)
    ) + first_table_customers * (1 + odds) * (1 + 2 * odds)
    second_order_correction = (
        other_customers
        * (third_cumulant / second_cumulant - 1 - first_table_customers)
        / (2 * second_cumulant)
    )
    return 1 + other_tables + second_order_correction, np.maximum(
        other_tables - other_customers**2 / second_cumulant, 0
    )
