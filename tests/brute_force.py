"""Reference estimators for testing the library, using dense matrices with explicit dummies."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd

INDICATORS = ["crg", "crnf", "dsr", "rpp", "cpp", "reer", "cbpol"]

_log_gamma = np.vectorize(math.lgamma)


class DenseFit(NamedTuple):
    coef: pd.Series
    std_error: pd.Series
    log_likelihood: float
    fitted: np.ndarray
    alpha: float = math.nan


def complete(panel: pd.DataFrame) -> pd.DataFrame:
    required_cols = [
        "country_code",
        "period",
        "policy_binary",
        "policy_intensity",
        *INDICATORS,
    ]
    rows = panel.dropna(subset=required_cols).reset_index(drop=True)
    return rows.assign(
        active=(rows.policy_binary > 0) * 1.0, y=np.trunc(rows.policy_intensity)
    )


def standardize(rows: pd.DataFrame) -> pd.DataFrame:
    values = rows[INDICATORS]
    return rows.assign(**((values - values.mean()) / values.std(ddof=0).replace(0, 1)))


def select_non_collinear_indicators(rows: pd.DataFrame) -> list[str]:
    lower_corr = np.tril(rows[INDICATORS].corr().abs().fillna(0), -1)
    return [
        name
        for name, row in zip(INDICATORS, lower_corr, strict=True)
        if row.max() <= 0.8
    ]


def drop_constant_outcome_groups(rows: pd.DataFrame, *group_cols: str) -> pd.DataFrame:
    while True:
        previous_count = len(rows)
        for group_col in group_cols:
            rows = rows[rows.groupby(group_col).active.transform("nunique") == 2]
        if len(rows) == previous_count:
            return rows


def matrix(
    rows: pd.DataFrame, regressors: list[str], *categorical_cols: str
) -> pd.DataFrame:
    parts = [pd.Series(1.0, rows.index, name="const"), rows[regressors]]
    for column in categorical_cols:
        prefix = "year" if column == "period" else column
        parts.append(
            pd.get_dummies(rows[column], prefix=prefix, drop_first=True, dtype=float)
        )
    return pd.concat(parts, axis=1)


def _build_dense_fit(x: pd.DataFrame, coef, covariance, *extra_fields) -> DenseFit:
    std_error = np.sqrt(np.diag(covariance))[: x.shape[1]]
    return DenseFit(
        pd.Series(coef, x.columns), pd.Series(std_error, x.columns), *extra_fields
    )


def least_squares(x: pd.DataFrame, y: pd.Series) -> DenseFit:
    design, n = x.to_numpy(), len(x)
    coef = np.linalg.lstsq(design, y)[0]
    rss = ((y - design @ coef) ** 2).sum()
    covariance = np.linalg.pinv(design.T @ design) * rss / (n - x.shape[1])
    log_likelihood = -n / 2 * (math.log(2 * math.pi * rss / n) + 1) if rss else math.nan
    return _build_dense_fit(x, coef, covariance, log_likelihood, design @ coef)


def logit_log_likelihood(y, eta: np.ndarray) -> float:
    return float((y * eta - np.logaddexp(0, eta)).sum())


def logit(x: pd.DataFrame, y: pd.Series) -> DenseFit:
    design = x.to_numpy()
    y = y.to_numpy()
    coef = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ coef))
        information = design.T * (p * (1 - p)) @ design
        step = np.linalg.solve(information, design.T @ (y - p))
        coef += step
        if np.abs(step).max() < 1e-11:
            covariance = np.linalg.inv(information)
            return _build_dense_fit(
                x, coef, covariance, logit_log_likelihood(y, design @ coef), p
            )
    raise np.linalg.LinAlgError("the logit has no finite fit")


def l1_logit(x: pd.DataFrame, y: pd.Series) -> DenseFit:
    """Fit an L1 logit by accelerated proximal gradient with restarts; column 0 is unpenalized."""
    design, y = x.to_numpy(), y.to_numpy()
    norms = np.maximum(np.linalg.norm(design, axis=0), 1e-9)
    step_size = 4 / np.linalg.norm(design / norms, 2) ** 2 / norms**2
    threshold = np.r_[0, step_size[1:]]
    coef = lookahead = np.zeros(x.shape[1])
    momentum_steps = 0
    for _ in range(50_000):
        raw_coef = lookahead + step_size * (
            design.T @ (y - 1 / (1 + np.exp(-(design @ lookahead))))
        )
        new_coef = np.sign(raw_coef) * np.maximum(np.abs(raw_coef) - threshold, 0)
        if np.abs((new_coef - lookahead) / step_size).max() < 1e-8:
            break
        momentum_steps = (
            0
            if ((lookahead - new_coef) / step_size) @ (new_coef - coef) > 0
            else momentum_steps + 1
        )
        coef, lookahead = new_coef, new_coef + momentum_steps / (momentum_steps + 3) * (
            new_coef - coef
        )
    nan_covariance = np.full((len(new_coef), len(new_coef)), np.nan)
    return _build_dense_fit(
        x,
        new_coef,
        nan_covariance,
        logit_log_likelihood(y, design @ new_coef),
        design @ new_coef,
    )


def negative_binomial_log_likelihood(
    y: np.ndarray, mu: np.ndarray, alpha: float
) -> float:
    size = 1 / alpha
    log_binom = _log_gamma(y + size) - math.lgamma(size) - _log_gamma(y + 1)
    return float(
        (
            log_binom + size * np.log(size / (size + mu)) + y * np.log(mu / (size + mu))
        ).sum()
    )


def negative_binomial(x: pd.DataFrame, y: pd.Series) -> DenseFit:
    """Fit by alternating Fisher scoring for the coefficients and bisection for size (1 / alpha)."""
    design = x.to_numpy()
    y = y.to_numpy()
    coef = np.zeros(x.shape[1])
    size = 1.0
    coef[0] = math.log(y.mean())
    j = np.arange(y.max())
    n_above = len(y) - np.searchsorted(np.sort(y), j, side="right")
    for _ in range(200):
        mu = np.exp(design @ coef)
        shrinkage = size / (size + mu)
        step = np.linalg.solve(
            design.T * (mu * shrinkage) @ design, design.T @ ((y - mu) * shrinkage)
        )
        coef += step / max(1, np.abs(step).max())
        mu, low, high = np.exp(design @ coef), 1e-4, 1e7
        for _ in range(60):
            size = math.sqrt(low * high)
            score_terms = (mu - y) / (size + mu) - np.log1p(mu / size)
            size_score = (n_above / (size + j)).sum() + score_terms.sum()
            low, high = (size, high) if size_score > 0 else (low, size)
        if np.abs(step).max() < 1e-11:
            break
    cross_info = design.T @ (mu * (mu - y) / (size + mu) ** 2)
    size_info = (n_above / (size + j) ** 2).sum() - (
        (mu**2 + size * y) / (size * (size + mu) ** 2)
    ).sum()
    coef_info = design.T * (size * mu * (size + y) / (size + mu) ** 2) @ design
    covariance = np.linalg.inv(
        np.block([[coef_info, cross_info[:, None]], [cross_info, size_info]])
    )
    log_likelihood = negative_binomial_log_likelihood(y, mu, 1 / size)
    return _build_dense_fit(x, coef, covariance, log_likelihood, mu, 1 / size)


def normal_p_values(fit: DenseFit) -> pd.Series:
    z = (fit.coef / fit.std_error).abs()
    return z.map(lambda value: max(math.erfc(value / math.sqrt(2)), 1e-12))


def student_p_value(t: float, dof: float) -> float:
    """Compute the two-sided Student's t p-value by quadrature over atan(t / sqrt(dof))."""
    start = math.atan(abs(t) / math.sqrt(dof))
    half_width = min(math.pi / 2 - start, 12 / math.sqrt(dof)) / 2
    nodes, weights = np.polynomial.legendre.leggauss(80)
    area = half_width * weights @ np.cos(start + half_width * (nodes + 1)) ** (dof - 1)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return max(2 * scale * area, 1e-12)


def auc(active, scores) -> float:
    active = np.asarray(active) > 0
    ranks = pd.Series(np.round(np.asarray(scores), 13)).rank()
    n_active = active.sum()
    n_inactive = (~active).sum()
    return (ranks[active].sum() - n_active * (n_active + 1) / 2) / (
        n_active * n_inactive
    )
