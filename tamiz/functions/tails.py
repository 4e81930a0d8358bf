"""Tail probabilities and quantiles for the test statistics reported by fitted models.

The expansions follow the NIST Digital Library of Mathematical Functions, sections 8.4 and 8.17.
"""

import math
from collections.abc import Callable
from itertools import count

# Smaller p-values are far below any significance threshold and are reported as 0.
MIN_P_VALUE = 1e-9

# Above this many residual degrees of freedom, the chi-square limit of F is more accurate than direct evaluation.
_LIMITING_DF = 10**8

_TINY = 1e-300


def format_p_value(p_value: float) -> float:
    """Normalize a p-value for reporting: return 0 below ``MIN_P_VALUE`` and cap it at 1."""
    return 0.0 if p_value < MIN_P_VALUE else min(p_value, 1.0)


def normal_two_sided_p_value(z: float) -> float:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_sf(statistic: float, df: int) -> float:
    """Evaluate the chi-square survival function, which is a finite sum for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    half_stat = statistic / 2
    powers = (k / 2 for k in range(df % 2, df, 2))
    total = math.fsum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return total + (math.erfc(math.sqrt(half_stat)) if df % 2 else 0.0)


def beta_cdf(x: float, a: float, b: float) -> float:
    """Evaluate the CDF of the beta distribution."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    scale = math.exp(
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log1p(-x)
    )
    if x < (a + 1) / (a + b + 2):
        return scale / (a * _beta_continued_fraction(x, a, b))
    return 1 - scale / (b * _beta_continued_fraction(1 - x, b, a))


def beta_quantile(p: float, a: float, b: float) -> float:
    """Return the ``p`` quantile of the beta distribution."""
    return _bisect(lambda x: beta_cdf(x, a, b) < p)


def f_sf(statistic: float, df1: int, df2: int) -> float:
    """Evaluate the survival function of the F distribution."""
    if df2 > _LIMITING_DF:
        return chi_square_sf(df1 * statistic, df1)
    return beta_cdf(df2 / (df2 + df1 * statistic), df2 / 2, df1 / 2)


def f_quantile(p: float, df1: int, df2: int) -> float:
    """Return the ``p`` quantile of the F distribution."""
    root = _bisect(lambda x: 1 - f_sf(x / (1 - x), df1, df2) < p)
    return root / (1 - root)


def t_two_sided_p_value(t: float, df: int) -> float:
    """Return the two-sided p-value of ``t`` under Student's t distribution."""
    return f_sf(t * t, 1, df)


def clopper_pearson(
    successes: int, trials: int, confidence: float = 0.95
) -> tuple[float, float]:
    """Return the exact (Clopper-Pearson) confidence interval for a binomial proportion."""
    tail_prob = (1 - confidence) / 2
    low = (
        beta_quantile(tail_prob, successes, trials - successes + 1)
        if successes > 0
        else 0.0
    )
    high = (
        beta_quantile(1 - tail_prob, successes + 1, trials - successes)
        if successes < trials
        else 1.0
    )
    return low, high


def _bisect(is_too_low: Callable[[float], bool]) -> float:
    """Use bisection to find the point in [0, 1] where ``is_too_low`` becomes false."""
    low, high = 0.0, 1.0
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if is_too_low(mid) else (low, mid)
    return mid


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    """Evaluate the continued fraction ``1 + d1 / (1 + d2 / (1 + ...))`` using the modified Lentz method."""
    value = 1.0
    numerator_ratio = 1.0
    denominator_ratio = 0.0
    for index in count(1):
        m = index // 2
        factor = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        term = factor * x / ((a + index - 1) * (a + index))
        denominator_ratio = 1 / (1 + term * denominator_ratio or _TINY)
        numerator_ratio = 1 + term / numerator_ratio or _TINY
        correction = numerator_ratio * denominator_ratio
        value *= correction
        if not abs(correction - 1) > 1e-15:
            break
    return value
