"""Per-block contributions to a model's log-likelihood and its derivatives.

A cell's linear predictor is its regressors times the *slopes* plus the fixed *effect* of its level.
Parameters are stored as one row per group, slopes first and effects last, so that a single pass
evaluates many independent models. The negative binomial appends log(alpha) as an extra slope.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from panelwright.models.blocks import Block, sum_by

# Sums over 0..count-1 are exact up to this many terms; the tail uses the Euler-Maclaurin formula.
_EXACT_TERMS = 128


class LikelihoodTerms(NamedTuple):
    """Per-cell log-likelihood and its first and negated second derivatives in the linear predictor.

    ``dispersion`` holds the first, negated mixed and negated second derivatives in log(alpha).
    """

    log_likelihood: np.ndarray
    score: np.ndarray
    weight: np.ndarray
    dispersion: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None


class Derivatives(NamedTuple):
    """Gradient and observed information per group. The fixed-effects submatrix is diagonal.

    ``slope_scale`` is the diagonal of the slope information before effects are partialled out.
    It is the reference scale for rounding error.
    """

    log_likelihood: np.ndarray
    slope_score: np.ndarray
    slope_information: np.ndarray
    slope_scale: np.ndarray
    effect_score: np.ndarray
    effect_information: np.ndarray
    cross_information: np.ndarray

    def of(self, groups: np.ndarray | int) -> Derivatives:
        """Select the derivatives for the given groups."""
        return Derivatives(*(array[groups] for array in self))


class LevelTotals(NamedTuple):
    """Sums of the outcomes per group and level."""

    n_rows: np.ndarray
    n_active: np.ndarray
    count: np.ndarray
    count_squared: np.ndarray
    n_negative: np.ndarray


Family = Callable[..., LikelihoodTerms]


def logit(block: Block, eta: np.ndarray) -> LikelihoodTerms:
    """Compute the logit likelihood terms.

    Both class probabilities are computed directly so that neither rounds to 0 in the tails.
    """
    min_odds = np.exp(-np.abs(eta))
    max_prob = 1 / (1 + min_odds)
    min_prob = min_odds / (1 + min_odds)
    p = np.where(eta > 0, max_prob, min_prob)
    q = np.where(eta > 0, min_prob, max_prob)
    n_inactive = block.n_rows - block.n_active
    n_misclassified = np.where(eta > 0, n_inactive, block.n_active)
    return LikelihoodTerms(
        log_likelihood=-block.n_rows * np.log1p(min_odds)
        - n_misclassified * np.abs(eta),
        score=block.n_active * q - n_inactive * p,
        weight=block.n_rows * p * q,
    )


def gaussian(block: Block, eta: np.ndarray) -> LikelihoodTerms:
    """Compute the Gaussian likelihood terms with unit variance and no normalizing constant.

    The log-likelihood is then minus half the residual sum of squares.
    """
    residual = block.count - eta
    return LikelihoodTerms(
        -block.n_rows * residual**2 / 2, block.n_rows * residual, block.n_rows
    )


def negative_binomial(
    block: Block, eta: np.ndarray, log_alpha: np.ndarray
) -> LikelihoodTerms:
    """Compute the NB2 likelihood terms, with mean mu = exp(eta) and variance mu + alpha * mu**2."""
    n = block.n_rows
    y = block.count
    mu = np.exp(eta)
    alpha = np.exp(log_alpha)
    inflation = 1 + alpha * mu
    log_inflation = np.log1p(alpha * mu)
    score = (y - mu) / inflation
    weight = mu * (1 + alpha * y) / inflation**2
    log_rising, log_rising_grad, log_rising_hess = _log_rising_factorial(y, alpha)
    log_factorial = _log_rising_factorial(y, np.ones_like(y))[0]
    zero_count_grad = log_inflation / alpha - mu / inflation
    return LikelihoodTerms(
        log_likelihood=n
        * (log_rising - log_factorial + y * eta - (y + 1 / alpha) * log_inflation),
        score=n * score,
        weight=n * weight,
        dispersion=(
            n * (log_rising_grad + zero_count_grad - y * alpha * mu / inflation),
            n * score * alpha * mu / inflation,
            n * (zero_count_grad - mu / inflation + weight - log_rising_hess),
        ),
    )


def _log_rising_factorial(y: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """Return the sum of log(1 + alpha * j) over j < y and its two derivatives in log(alpha)."""
    sums = np.zeros((3, len(y)))
    indices = np.flatnonzero(y > 1)
    for j in range(1, _EXACT_TERMS):
        if not len(indices):
            return sums
        v = alpha[indices] * j
        sums[:, indices] += (np.log1p(v), v / (1 + v), v / (1 + v) ** 2)
        indices = indices[y[indices] > j + 1]
    sums[:, indices] += _antidifference(y[indices], alpha[indices])
    sums[:, indices] -= _antidifference(_EXACT_TERMS, alpha[indices])
    return sums


def _antidifference(j: np.ndarray | int, alpha: np.ndarray) -> np.ndarray:
    v = alpha * (j - 0.5)
    log1p_v = np.log1p(v)
    integrals = (
        np.array([(1 + v) * log1p_v - v, v - log1p_v, log1p_v - v / (1 + v)]) / alpha
    )
    first_derivs = (
        np.array([1 / (1 + v), 1 / (1 + v) ** 2, (1 - v) / (1 + v) ** 3]) * alpha
    )
    return integrals - first_derivs / 24


def compute_outcome_contributions(block: Block) -> np.ndarray:
    """Compute each cell's contribution to the fields of :class:`LevelTotals`."""
    n, y = block.n_rows, block.count
    return np.array([n, block.n_active, n * y, n * y**2, n * (y < 0)])


def level_totals(n_groups: int, n_levels: int, block: Block) -> LevelTotals:
    """Compute a block's contribution to the outcome totals per group and level."""
    values = compute_outcome_contributions(block)
    totals = sum_by(block.group * n_levels + block.level, values, n_groups * n_levels)
    return LevelTotals(*totals.T.reshape(len(values), n_groups, n_levels))


def derivatives(
    family: Family, slopes: np.ndarray, effects: np.ndarray, block: Block
) -> Derivatives:
    """Compute a block's contribution to the log-likelihood and its derivatives.

    Cells with an infinite effect are perfectly predicted and contribute nothing. A NaN effect
    marks a group that needs no further iterations.
    """
    n_groups, n_levels = effects.shape
    block = block.where(np.isfinite(effects[block.group, block.level]))
    x = block.x
    cell_slopes = slopes.T.take(block.group, axis=1)
    eta = effects[block.group, block.level] + (cell_slopes[: len(x)] * x).sum(axis=0)
    with np.errstate(all="ignore"):
        terms = family(block, eta, *cell_slopes[len(x) :])
        score, cross = terms.score * x, terms.weight * x
        information = sum_by(block.group, cross[:, None] * x, n_groups)
        if terms.dispersion:
            alpha_score, alpha_cross, alpha_weight = terms.dispersion
            score, cross = np.vstack([score, alpha_score]), np.vstack(
                [cross, alpha_cross]
            )
            alpha_info = sum_by(
                block.group, np.vstack([alpha_cross * x, alpha_weight]), n_groups
            )
            information = np.pad(information, [(0, 0), (0, 1), (0, 1)])
            information[:, -1] = information[:, :, -1] = alpha_info
        level_sums = sum_by(
            block.group * n_levels + block.level,
            np.vstack([terms.score, terms.weight, cross]),
            n_groups * n_levels,
        ).reshape(n_groups, n_levels, -1)
        return Derivatives(
            log_likelihood=sum_by(block.group, terms.log_likelihood, n_groups),
            slope_score=sum_by(block.group, score, n_groups),
            slope_information=information,
            slope_scale=np.diagonal(information, axis1=1, axis2=2),
            effect_score=level_sums[..., 0],
            effect_information=level_sums[..., 1],
            cross_information=level_sums[..., 2:],
        )
