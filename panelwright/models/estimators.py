"""Logit, L1 logit, negative binomial and OLS estimators.

They access the data only through sums, which may be computed locally or across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from panelwright.models import likelihood
from panelwright.models.blocks import BlockAggregator
from panelwright.models.inference import compute_p_values
from panelwright.models.lasso import l1_penalty, lasso_step
from panelwright.models.likelihood import Derivatives, Family, LevelTotals
from panelwright.models.newton import (
    Solution,
    Step,
    find_independent_slopes,
    maximize,
    newton_step,
    solve,
)

LOGIT = "logit"
L1_LOGIT = "l1_logit"
NEGATIVE_BINOMIAL = "negative_binomial"
OLS = "ols"

# Below this threshold, alpha is treated as converging to 0: the counts are not overdispersed.
MIN_ALPHA = 1e-8
_MIN_INITIAL_ALPHA = 0.1


@dataclass(frozen=True)
class Design:
    """An estimation sample: its block aggregator and outcome totals per group and level."""

    total: BlockAggregator
    totals: LevelTotals
    n_regressors: int
    derivatives: Callable[..., Derivatives] = likelihood.derivatives

    @classmethod
    def of(
        cls, aggregate: BlockAggregator, n_groups: int, n_levels: int, n_regressors: int
    ) -> Design:
        """Build a design, computing the outcome totals in an initial pass."""
        totals = aggregate(partial(likelihood.level_totals, n_groups, n_levels))
        return cls(aggregate, LevelTotals(*totals), n_regressors)

    def intercept_only(self) -> Design:
        """Return the null model design, a baseline without regressors or levels."""
        return Design(
            lambda function: self.total(lambda block: function(block.intercept_only())),
            LevelTotals(*(total.sum(axis=1, keepdims=True) for total in self.totals)),
            n_regressors=0,
        )

    def only(self, group_mask: np.ndarray) -> Design:
        """Return a design that fits only the selected groups by zeroing the others' totals."""
        totals = LevelTotals(*(total * group_mask[:, None] for total in self.totals))
        return replace(self, totals=totals)

    def evaluate(self, family: Family, params: np.ndarray) -> Derivatives:
        """Compute the log-likelihood and its derivatives at ``params`` in one pass."""
        slopes, effects = self.split(params)
        return Derivatives(
            *self.total(partial(self.derivatives, family, slopes, effects))
        )

    def split(self, params: np.ndarray) -> list[np.ndarray]:
        """Split ``params`` into slopes and fixed effects."""
        return np.hsplit(params, [params.shape[1] - self.totals.n_rows.shape[1]])

    def start(self, *extra_params: np.ndarray) -> np.ndarray:
        """Build the initial parameters: zeros for the regressors, followed by ``extra_params``."""
        return np.hstack(
            [np.zeros((len(self.totals.n_rows), self.n_regressors)), *extra_params]
        )


class Estimates(NamedTuple):
    """Per-group estimates, ordered as intercept, slopes, then contrasts against the first level."""

    coef: np.ndarray
    std_error: np.ndarray
    p_value: np.ndarray


@dataclass(frozen=True)
class Fit:
    """One estimator's result for every group.

    ``converged`` means the fitted values reached the optimum. A slope that isn't ``identified``
    is collinear and was fixed at 0. A perfectly predicted level has an infinite effect.
    ``exhausted`` means the iteration limit was hit before a finite fit was found or ruled out.
    """

    method: str
    converged: np.ndarray
    identified: np.ndarray
    slopes: np.ndarray
    effects: np.ndarray
    log_likelihood: np.ndarray
    inverse: Solution | None = None
    alpha: np.ndarray | None = None
    residual_sum: np.ndarray | None = None
    dof: np.ndarray | None = None
    exhausted: np.ndarray | bool = False

    @property
    def unique(self) -> np.ndarray:
        """Whether each group converged with all slopes identified and, if set, positive ``dof``."""
        return (
            self.converged
            & self.identified.all(axis=1)
            & (self.dof is None or self.dof > 0)
        )

    def estimates(self) -> Estimates:
        """Return the regression table, with NaN where no finite, unique estimate exists."""
        with np.errstate(all="ignore"):
            intercept = self.effects[:, :1]
            slopes = np.where(self.identified, self.slopes, np.nan)
            coef = np.hstack([intercept, slopes, self.effects[:, 1:] - intercept])
            is_valid = np.isfinite(coef) & self.converged[:, None]
            coef, std_error = np.where(
                is_valid, [coef, np.sqrt(self._variances())], np.nan
            )
            dof = np.inf if self.dof is None else self.dof[:, None]
            return Estimates(coef, std_error, compute_p_values(coef / std_error, dof))

    def _variances(self) -> np.ndarray:
        if self.inverse is None:
            return np.full(
                (len(self.slopes), self.slopes.shape[1] + self.effects.shape[1]), np.nan
            )
        covariance = self.inverse.slope_covariance
        loading = self.inverse.loading.copy()
        effect_var = self.inverse.effect_variance.copy()
        loading[:, 1:] -= loading[:, :1]
        effect_var[:, 1:] += effect_var[:, :1]
        level_var = effect_var + np.einsum(
            "gls,gst,glt->gl", loading, covariance, loading
        )
        slope_var = np.diagonal(covariance, axis1=1, axis2=2)[:, : self.slopes.shape[1]]
        variances = np.hstack([level_var[:, :1], slope_var, level_var[:, 1:]])
        if self.dof is None:
            return variances
        return (
            variances
            * np.where(self.dof > 0, self.residual_sum / self.dof, np.nan)[:, None]
        )


Estimator = Callable[[Design], Fit]


def fit_logit(design: Design) -> Fit:
    """Fit an unpenalized logit for the probability of being active by maximum likelihood."""
    totals = design.totals
    with np.errstate(all="ignore"):
        start_params = design.start(
            np.log(totals.n_active / (totals.n_rows - totals.n_active))
        )
    evaluate = partial(design.evaluate, likelihood.logit)
    start_derivs = evaluate(start_params)
    identified = find_independent_slopes(start_derivs)

    def compute_step(
        groups: np.ndarray, derivs: Derivatives, current_params: np.ndarray
    ) -> Step:
        step = newton_step(derivs, current_params, identified[groups])
        # A likelihood above 1/2 implies every row is classified correctly: perfect separation.
        separated = (derivs.log_likelihood > math.log(0.5)) & ~step.converged
        return step.failing(separated)

    params, derivs, converged, exhausted = maximize(
        evaluate, start_params, start_derivs, compute_step
    )
    slopes, effects = design.split(params)
    estimates = (slopes, effects, derivs.log_likelihood, solve(derivs, identified))
    return Fit(LOGIT, converged, identified, *estimates, exhausted=exhausted)


def fit_l1_logit(design: Design, weight: float = 1.0) -> Fit:
    """Fit a logit with L1 penalty ``weight``. Requires only that both outcome classes occur."""
    n_active = design.totals.n_active
    n_inactive = design.totals.n_rows - design.totals.n_active
    start_params = design.start(np.log((n_active + 0.5) / (n_inactive + 0.5)))
    start_params[~(n_active.any(axis=1) & n_inactive.any(axis=1))] = np.nan
    evaluate = partial(design.evaluate, likelihood.logit)
    params, derivs, converged, exhausted = maximize(
        evaluate,
        start_params,
        evaluate(start_params),
        lambda groups, derivs, current_params: lasso_step(
            weight, derivs, current_params
        ),
        partial(l1_penalty, design.n_regressors, weight),
    )
    slopes, effects = design.split(params)
    identified = np.full(slopes.shape, True)
    return Fit(
        L1_LOGIT,
        converged,
        identified,
        slopes,
        effects,
        derivs.log_likelihood,
        exhausted=exhausted,
    )


def fit_negative_binomial(design: Design) -> Fit:
    """Fit a negative binomial model with variance mu + alpha * mu**2, estimating alpha jointly."""
    totals = design.totals
    n_regressors = design.n_regressors
    with np.errstate(all="ignore"):
        means = totals.count / totals.n_rows
        sum_squared_means = (means * totals.count).sum(axis=1)
        alpha = (totals.count_squared - totals.count).sum(
            axis=1
        ) / sum_squared_means - 1
        log_alpha = np.log(np.maximum(alpha, _MIN_INITIAL_ALPHA))
        start_params = design.start(log_alpha[:, None], np.log(means))
    start_params[totals.n_negative.any(axis=1) | np.isnan(log_alpha)] = np.nan
    evaluate = partial(design.evaluate, likelihood.negative_binomial)
    start_derivs = evaluate(start_params)
    identified = find_independent_slopes(start_derivs)
    identified[:, n_regressors] = True

    def compute_step(
        groups: np.ndarray, derivs: Derivatives, current_params: np.ndarray
    ) -> Step:
        below_min_alpha = current_params[:, n_regressors] < math.log(MIN_ALPHA)
        return newton_step(derivs, current_params, identified[groups]).failing(
            below_min_alpha
        )

    params, derivs, converged, exhausted = maximize(
        evaluate, start_params, start_derivs, compute_step
    )
    slopes, effects = design.split(params)
    return Fit(
        NEGATIVE_BINOMIAL,
        converged,
        identified[:, :n_regressors],
        slopes[:, :n_regressors],
        effects,
        derivs.log_likelihood,
        solve(derivs, identified),
        alpha=np.exp(slopes[:, n_regressors]),
        exhausted=exhausted,
    )


def fit_least_squares(design: Design) -> Fit:
    """Fit OLS to the count outcome, using one pass to solve and another for exact residuals."""
    totals = design.totals
    n_rows = totals.n_rows.sum(axis=1)
    with np.errstate(all="ignore"):
        start_params = design.start(totals.count / totals.n_rows)
        start_derivs = design.evaluate(likelihood.gaussian, start_params)
        identified = find_independent_slopes(start_derivs)
        solution = solve(start_derivs, identified)
        params = start_params + solution.change
        residual_sum = -2 * design.evaluate(likelihood.gaussian, params).log_likelihood
        log_likelihood = -n_rows / 2 * (np.log(2 * np.pi * residual_sum / n_rows) + 1)
    return Fit(
        OLS,
        np.isfinite(params).all(axis=1),
        identified,
        *design.split(params),
        np.where(residual_sum > 0, log_likelihood, np.nan),
        solution,
        residual_sum=residual_sum,
        dof=n_rows - identified.sum(axis=1) - totals.n_rows.shape[1],
    )
