"""The chi-square distribution for integer degrees of freedom."""

import math


def survival_function(statistic: float, dof: int) -> float:
    """Return the upper-tail probability P(X > `statistic`)."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    shape = dof % 2 / 2
    total = math.erfc(math.sqrt(half)) if shape else 0.0
    term = half**shape * math.exp(-half) / math.gamma(shape + 1)
    for step in range(1, dof // 2 + 1):
        total += term
        term *= half / (shape + step)
    return min(total, 1.0)


def quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF at `probability` by bisection."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie strictly between 0 and 1")
    low, high = 0.0, float(dof)
    while survival_function(high, dof) > 1 - probability:
        low, high = high, 2 * high
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if survival_function(mid, dof) > 1 - probability else (low, mid)
        )
    return high
