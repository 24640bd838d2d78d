"""Tail probabilities for the test statistics of a fitted model."""

from __future__ import annotations

import math
from itertools import count

# At or above this threshold, log-gamma differences use Stirling's series to avoid catastrophic cancellation.
LARGE_PARAMETER = 1e4


def normal_two_sided_p_value(z: float) -> float:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def student_t_two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of `t` under Student's t-distribution with `dof` degrees of freedom."""
    return f_upper_tail(t * t, 1, dof)


def f_upper_tail(f: float, numerator_dof: int, denominator_dof: int) -> float:
    """Return the F-distribution's survival function at `f`, using the regularized incomplete beta function."""
    odds = numerator_dof * f / denominator_dof
    if not 0 < odds < math.inf:
        return float(odds <= 0)
    a, b = denominator_dof / 2, numerator_dof / 2
    prefactor = math.exp(
        b * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    # The continued fraction converges quickly on only one side of the mean. Use the symmetry relation on the other.
    if odds > (b + 1) / (a + 1):
        return prefactor / a / _beta_continued_fraction(a, b, 1 / (1 + odds))
    return 1 - prefactor / b / _beta_continued_fraction(b, a, odds / (1 + odds))


def _log_beta(a: float, b: float) -> float:
    small, large = sorted([a, b])
    if large < LARGE_PARAMETER:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    lgamma_diff = (
        (large - 0.5) * math.log1p(small / large)
        + small * (math.log(a + b) - 1)
        - small / (12 * large * (a + b))
    )
    return math.lgamma(small) - lgamma_diff


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate 1 + d1 / (1 + d2 / (1 + ...)) by Lentz's method, with the terms from NIST DLMF formula 8.17.23."""
    value, numerator_ratio, denominator_ratio = 1.0, 1.0, math.inf
    for m in count():
        previous = value
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        for term in (odd_term, even_term):
            numerator_ratio, denominator_ratio = (
                1 + term / ratio or 1e-300
                for ratio in (numerator_ratio, denominator_ratio)
            )
            value *= numerator_ratio / denominator_ratio
        if math.isclose(value, previous, rel_tol=1e-14):
            return value
