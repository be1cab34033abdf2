"""Two-sided p-values."""

from __future__ import annotations

import math

import numpy as np

MIN_P_VALUE = 1e-12

# Above this, a corrected normal approximation is more accurate than the log-gamma differences.
_NORMAL_APPROX_DOF = 2e6


def compute_p_values(statistics: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute two-sided p-values from Student's t, or from the normal where ``dof`` is infinite."""
    with np.errstate(invalid="ignore"):
        p_values = np.vectorize(_two_tailed_p_value, otypes=[float])(statistics, dof)
    return np.maximum(p_values, MIN_P_VALUE)


def _two_tailed_p_value(t: float, dof: float) -> float:
    if math.isnan(t) or not dof > 0:
        return math.nan
    if math.isinf(t * t):
        return 0.0
    if dof > _NORMAL_APPROX_DOF or t * t == 0:
        z = t * (1 - 1 / (4 * dof)) / math.sqrt(1 + t * t / (2 * dof))
        return math.erfc(abs(z) / math.sqrt(2))
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    if x < (dof + 2) / (dof + 5):
        return _incomplete_beta(dof / 2, 0.5, x, one_minus_x)
    return 1 - _incomplete_beta(0.5, dof / 2, one_minus_x, x)


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularized incomplete beta function by continued fraction (DLMF 8.17.22)."""
    fraction = 1.0
    for m in range(200, 0, -1):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        fraction = 1 + odd / (1 + even / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )
