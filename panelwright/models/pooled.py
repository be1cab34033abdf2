"""Pooled models fitted on the whole sample, with a dummy for every level except the first."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from panelwright.errors import ConvergenceError
from panelwright.functions.labels import stars
from panelwright.models.blocks import distributed_total, pack_blocks
from panelwright.models.cells import Cells
from panelwright.models.estimators import (
    L1_LOGIT,
    LOGIT,
    NEGATIVE_BINOMIAL,
    OLS,
    Design,
    Estimator,
    Fit,
    fit_negative_binomial,
)
from panelwright.models.scoring import LogitScorer
from panelwright.runtime import create_small_dataframe

INTERCEPT = "const"
DUMMY_PREFIX = "year_"

_COEFFICIENTS_SCHEMA = (
    "term string, coef double, std_error double, p_value double, marginal_effect double,"
    " method string, alpha double, log_likelihood double, n_obs bigint"
)
STATISTICS_SCHEMA = (
    "method string, n_obs bigint, activations bigint, activation_rate double, n_params int,"
    " log_likelihood double, aic double, r_squared double"
)


def term_names(regressors: Sequence[str], levels: Sequence[str]) -> list[str]:
    """Return the model's term names in order: intercept, regressors, level dummies."""
    return [INTERCEPT, *regressors, *(f"{DUMMY_PREFIX}{level}" for level in levels[1:])]


class FitStatistics(NamedTuple):
    """Goodness-of-fit statistics. ``r_squared`` is McFadden's, except for least squares."""

    method: str
    n_obs: int
    activations: int
    activation_rate: float
    n_params: int
    log_likelihood: float
    aic: float
    r_squared: float


@dataclass(frozen=True)
class PooledSample:
    """Standardized regressors held on the executors for repeated or concurrent fits."""

    cells: Cells
    regressors: Sequence[str]
    design: Design

    @property
    def activation_rate(self) -> float:
        return (
            self.cells.n_active / self.cells.n_rows if self.cells.n_rows else math.nan
        )

    def fit(self, estimator: Estimator, fallback: Estimator | None = None) -> Model:
        """Fit with ``estimator``, using ``fallback`` if there is no unique finite solution."""
        model = Model(self, estimator(self.design))
        if np.any(model.fit.exhausted):
            raise ConvergenceError(f"the {model.fit.method} model ran out of passes")
        return model if model.solved or fallback is None else self.fit(fallback)


@dataclass(frozen=True)
class Model:
    """A fitted pooled model and its summary tables."""

    sample: PooledSample
    fit: Fit

    @property
    def converged(self) -> bool:
        """Whether the fit converged to finite fitted values."""
        return bool(self.fit.converged[0])

    @property
    def solved(self) -> bool:
        """Whether the fit converged and the regressors have unique coefficients."""
        return bool(self.fit.unique[0])

    def coefficients(self, all_terms: bool = False) -> DataFrame:
        """Return one row per regressor, or one per term if ``all_terms`` is set.

        Estimates are null if the model is not solved. For logit models, ``marginal_effect`` is the
        change in probability per standard deviation, evaluated at the sample's activation rate.
        """
        cells = self.sample.cells
        regressors = self.sample.regressors
        fit = self.fit
        rate = (
            self.sample.activation_rate if fit.method in (LOGIT, L1_LOGIT) else math.nan
        )
        coef, std_error, p_value = (
            self._if_solved(values) for values in fit.estimates()
        )
        alpha = self._if_solved(fit.alpha)
        log_likelihood = self._if_solved(fit.log_likelihood)
        model_fields = (fit.method, alpha, log_likelihood, cells.n_rows)
        rows = [
            (
                term,
                coef[i],
                std_error[i],
                p_value[i],
                coef[i] * rate * (1 - rate),
                *model_fields,
            )
            for i, term in enumerate(term_names(regressors, cells.levels))
            if all_terms or 1 <= i <= len(regressors)
        ]
        coefficients_df = create_small_dataframe(
            cells.frame.sparkSession, rows, _COEFFICIENTS_SCHEMA
        )
        return coefficients_df.withColumn("stars", stars("p_value"))

    def statistics(self) -> FitStatistics:
        """Return fit statistics. Call inside :func:`pooled`, as count models also fit a null model."""
        cells, method = self.sample.cells, self.fit.method
        n_terms = len(term_names(self.sample.regressors, cells.levels))
        n_params = n_terms + 1 if method == NEGATIVE_BINOMIAL else n_terms
        log_likelihood = self._if_solved(self.fit.log_likelihood)
        return FitStatistics(
            method=method,
            n_obs=cells.n_rows,
            activations=cells.n_active,
            activation_rate=self.sample.activation_rate,
            n_params=n_params,
            log_likelihood=log_likelihood,
            aic=2 * n_params - 2 * log_likelihood,
            r_squared=1 - self._unexplained() if self.solved else math.nan,
        )

    def scorer(self) -> LogitScorer:
        """Build a scorer for the logit's fitted values, which are unique even under collinearity."""
        cells = self.sample.cells
        converged = self.converged
        slopes = (
            self.fit.slopes[0] if converged else np.zeros_like(self.fit.slopes[0])
        ).tolist()
        effects = [
            e if converged or math.isinf(e) else None
            for e in self.fit.effects[0].tolist()
        ]
        return LogitScorer(
            slopes=dict(zip(self.sample.regressors, slopes, strict=True)),
            scales={name: cells.scales[name] for name in self.sample.regressors},
            level=cells.level,
            effects=dict(zip(cells.levels or [None], effects, strict=True)),
        )

    def _if_solved(self, group_values: np.ndarray | None) -> np.ndarray | float:
        if group_values is None:
            return math.nan
        return group_values[0] if self.solved else group_values[0] * math.nan

    def _unexplained(self) -> float:
        """Return the ratio of the model's loss to the loss of the intercept-only model."""
        cells = self.sample.cells
        null_design = self.sample.design.intercept_only()
        if self.fit.method == OLS:
            total_sum_squares = (
                null_design.totals.count_squared
                - null_design.totals.count**2 / cells.n_rows
            ).item()
            return (
                self.fit.residual_sum[0] / total_sum_squares
                if total_sum_squares > 0
                else math.nan
            )
        if self.fit.method == NEGATIVE_BINOMIAL:
            return (
                self.fit.log_likelihood[0]
                / fit_negative_binomial(null_design).log_likelihood[0]
            )
        class_counts = (cells.n_active, cells.n_rows - cells.n_active)
        return self.fit.log_likelihood[0] / sum(
            n * math.log(n / cells.n_rows) for n in class_counts
        )


@contextmanager
def pooled(cells: Cells, regressors: Sequence[str]) -> Iterator[PooledSample]:
    """Yield a pooled sample of ``cells`` for fitting on some or all of their regressors."""
    numeric_df = cells.with_level_no().selectExpr(
        "0 as group_no", *cells.block_columns(regressors)
    )
    blocks = pack_blocks(numeric_df.coalesce(cells.n_tasks))
    with distributed_total(blocks, len(regressors), cells.n_tasks) as aggregate:
        design = Design.of(aggregate, 1, max(1, len(cells.levels)), len(regressors))
        yield PooledSample(cells, regressors, design)
