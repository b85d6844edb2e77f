"""Exact confidence bounds for a binomial proportion."""

import numpy as np


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``. Requires ``0 < p < 1``."""
    counts = np.arange(successes + 1)
    log_coefficients = np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    log_sequence_probs = counts * np.log(p) + (trials - counts) * np.log1p(-p)
    log_pmf = np.append(0, log_coefficients) + log_sequence_probs
    return float(np.exp(np.logaddexp.reduce(log_pmf)))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
