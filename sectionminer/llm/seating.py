"""Sample table counts in the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on the seating arrangement only through the number of tables serving each dish. With the individual
assignments marginalised out, the probability that a dish's c customers occupy t tables is proportional to
S(c, t) * weight ** t, where S denotes the generalised Stirling numbers for the discount (Teh 2006) and ``weight`` is
the weight of opening a new table.
"""

import numpy as np

# The exact distribution is tabulated up to this many customers. Above that it is narrow, so a normal approximation
# is used.
_MAX_TABULATED_CUSTOMERS = 256
_BISECTION_STEPS = 50


def sample_tables(
    customer_counts: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count for each dish. Dishes with zero or one customer get zero or one table, respectively."""
    table_counts = np.minimum(customer_counts, 1)
    order = np.flatnonzero(customer_counts > 1)
    order = order[np.argsort(customer_counts[order], kind="stable")]
    *exact_groups, approx_idx = np.split(
        order,
        np.searchsorted(
            customer_counts[order], np.arange(3, _MAX_TABULATED_CUSTOMERS + 2)
        ),
    )

    log_stirling = np.zeros(1)
    for n_customers, dish_idx in enumerate(exact_groups, 2):
        log_existing_table = log_stirling + np.log(
            n_customers - 1 - discount * np.arange(1, n_customers)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
        )
        if len(dish_idx):
            logits = log_stirling[:, None] + np.outer(
                np.arange(n_customers), log_weights[dish_idx]
            )
            cumulative = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            table_counts[dish_idx] = 1 + np.sum(
                cumulative < rng.random(len(dish_idx)) * cumulative[-1], axis=0
            )

    mean, variance = _table_count_moments(
        customer_counts[approx_idx], np.exp(log_weights[approx_idx]), discount
    )
    table_counts[approx_idx] = np.clip(
        np.rint(rng.normal(mean, np.sqrt(variance))), 1, customer_counts[approx_idx]
    )
    return table_counts


def sample_new_table_weight(
    table_counts: np.ndarray | int,
    discount: float,
    strength: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the per-restaurant factor of the new-table weight, with mean ``strength + discount * table_counts``.

    Conditioned on this auxiliary variable, a restaurant's dishes are independent and can be sampled in separate tasks.
    """
    return discount * rng.gamma(strength / discount + table_counts)


def _table_count_moments(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance from the saddle point z of exp(weights / discount * (1 - (1 - z) ** discount))."""
    logit = np.zeros(len(customer_counts))
    step = 128.0
    for _ in range(_BISECTION_STEPS):
        log_z = -np.logaddexp(0, -logit)
        log_1mz = -np.logaddexp(0, logit)
        logit += np.where(
            weights * np.exp(log_z + (discount - 1) * log_1mz) < customer_counts,
            step,
            -step,
        )
        step /= 2
    z = np.exp(log_z)
    expected = -weights / discount * np.expm1(discount * log_1mz)
    return expected + z, np.maximum(
        expected - customer_counts * np.exp(log_1mz) / (1 - discount * z), 0
    )
