"""Newton's method on aggregated derivatives, vectorized across groups.

The fixed effects are partialled out first, so the linear system has one row per slope regardless
of the number of levels.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from panelwright.models.likelihood import Derivatives

MAX_PASSES = 200

# Relative step size thresholds: converged, above numerical noise, and the maximum allowed.
SMALL_STEP = 1e-8
CLEAR_STEP = 1e-3
LARGEST_STEP = 2.0

# Predicted gain thresholds: within rounding error, and too small for a step of CLEAR_STEP or more.
NO_GAIN, FLAT_GAIN = 1e-17, 1e-10

# A regressor is collinear if earlier ones leave less than this fraction of its information.
REDUNDANCY_TOLERANCE = 1e-10
_SINGULARITY_TOLERANCE = 1e-13
_LIKELIHOOD_TOLERANCE = 1e-11


class Step(NamedTuple):
    """A proposed parameter update, with per-group convergence and failure flags."""

    change: np.ndarray
    converged: np.ndarray
    failed: np.ndarray

    def failing(self, mask: np.ndarray) -> Step:
        """Return a copy of this step with the groups in ``mask`` marked as failed."""
        return Step(self.change, self.converged & ~mask, self.failed | mask)


class Solution(NamedTuple):
    """The Newton step, its predicted gain, and the components of the inverse information matrix."""

    change: np.ndarray
    gain: np.ndarray
    eigenvalues: np.ndarray
    slope_covariance: np.ndarray
    effect_variance: np.ndarray
    loading: np.ndarray


class Optimum(NamedTuple):
    """The optimization result for each group, and whether it converged or hit the pass limit."""

    parameters: np.ndarray
    derivatives: Derivatives
    converged: np.ndarray
    exhausted: np.ndarray


StepRule = Callable[[np.ndarray, Derivatives, np.ndarray], Step]


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return ``1 / values`` for positive values and 0 elsewhere."""
    return np.divide(1, values, out=np.zeros(values.shape), where=values > 0)


def _partial_out_effects(derivatives: Derivatives) -> tuple[np.ndarray, np.ndarray]:
    """Return the effects' loadings on the slopes and the slope information (Schur complement)."""
    loading = (
        derivatives.cross_information
        * safe_reciprocal(derivatives.effect_information)[..., None]
    )
    return (
        loading,
        derivatives.slope_information
        - loading.swapaxes(1, 2) @ derivatives.cross_information,
    )


def find_independent_slopes(derivatives: Derivatives) -> np.ndarray:
    """Return a mask of slopes that are not collinear with the effects and preceding slopes."""
    _, information = _partial_out_effects(derivatives)
    independent = np.zeros(derivatives.slope_score.shape, dtype=bool)
    for j in range(independent.shape[1]):
        independent[:, j] = information[:, j, j] > REDUNDANCY_TOLERANCE * np.abs(
            derivatives.slope_scale[:, j]
        )
        inverse_pivot = safe_reciprocal(information[:, j, j] * independent[:, j])
        information = (
            information
            - inverse_pivot[:, None, None]
            * information[:, :, j, None]
            * information[:, None, j]
        )
    return independent


def solve(derivatives: Derivatives, free_mask: np.ndarray) -> Solution:
    """Compute the Newton step for effects and slopes, holding slopes outside ``free_mask`` fixed.

    The step is an ascent direction even where the likelihood is not concave.
    """
    loading, information = _partial_out_effects(derivatives)
    scale = safe_reciprocal(np.sqrt(np.abs(derivatives.slope_scale))) * free_mask
    scale_matrix = scale[:, :, None] * scale[:, None]
    fixed_diagonal = np.eye(free_mask.shape[1]) * ~free_mask[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(information * scale_matrix) + fixed_diagonal
    )
    scaled_vectors = (
        eigenvectors / np.maximum(np.abs(eigenvalues), _SINGULARITY_TOLERANCE)[:, None]
    )
    covariance = scaled_vectors @ eigenvectors.swapaxes(1, 2) * scale_matrix

    effect_variance = safe_reciprocal(derivatives.effect_information)
    score = derivatives.slope_score - np.einsum(
        "gl,gls->gs", derivatives.effect_score, loading
    )
    slope_step = np.einsum("gst,gt->gs", covariance, score)
    effect_step = derivatives.effect_score * effect_variance - np.einsum(
        "gls,gs->gl", loading, slope_step
    )
    gain = (slope_step * derivatives.slope_score).sum(axis=1) + (
        effect_step * derivatives.effect_score
    ).sum(axis=1)
    change = np.hstack([slope_step, effect_step])
    return Solution(change, gain, eigenvalues, covariance, effect_variance, loading)


def relative_step_size(change: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Return each group's largest change: relative for large parameters, absolute for small ones."""
    return (np.abs(change) / (1 + np.abs(parameters))).max(axis=-1)


def clip_step(change: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Scale down steps that exceed the trust region of the quadratic approximation."""
    return change * (LARGEST_STEP / np.maximum(size, LARGEST_STEP))[:, None]


def newton_step(
    derivatives: Derivatives, parameters: np.ndarray, free_mask: np.ndarray
) -> Step:
    """Compute one Newton step for unpenalized maximum likelihood."""
    return check_step_convergence(
        solve(derivatives, free_mask), derivatives, parameters
    )


def check_step_convergence(
    solution: Solution, derivatives: Derivatives, parameters: np.ndarray
) -> Step:
    """Return the clipped step with per-group convergence and failure flags.

    If the maximum lies at infinity, as under separation, steps stay large while their gain
    vanishes. This is reported as a failure rather than as a huge estimate.
    """
    size = relative_step_size(solution.change, parameters)
    stationary = (size < SMALL_STEP) | ((size < CLEAR_STEP) & (solution.gain < NO_GAIN))
    diverging = (size >= CLEAR_STEP) & (solution.gain < FLAT_GAIN)
    singular = (np.abs(solution.eigenvalues) < _SINGULARITY_TOLERANCE).any(axis=1)
    at_saddle = stationary & (solution.eigenvalues < 0).any(axis=1)
    failed = (
        diverging
        | singular
        | at_saddle
        | ~np.isfinite(size + derivatives.log_likelihood)
    )
    return Step(clip_step(solution.change, size), stationary & ~failed, failed)


def maximize(
    evaluate: Callable[[np.ndarray], Derivatives],
    start: np.ndarray,
    start_derivatives: Derivatives,
    step_rule: StepRule,
    penalty: Callable[[np.ndarray], np.ndarray | float] = lambda parameters: 0.0,
) -> Optimum:
    """Maximize the penalized likelihood with ``step_rule``, halving any step that decreases it.

    Each call to ``evaluate`` is one pass over the data. Groups initialized to NaN are skipped.
    """
    parameters = start.copy()
    derivatives = Derivatives(*map(np.array, start_derivatives))
    running = ~np.isnan(start).any(axis=1)
    converged = np.zeros_like(running)
    step_length = np.ones(len(start))
    for _ in range(MAX_PASSES):
        groups = np.flatnonzero(running)
        if not len(groups):
            break
        step = step_rule(groups, derivatives.of(groups), parameters[groups])
        converged[groups] = step.converged
        running[groups] = ~(step.converged | step.failed)
        if not running.any():
            break
        trial = parameters.copy()
        trial[groups] += step_length[groups, None] * step.change
        trial[~running] = np.nan
        trial_derivatives = evaluate(trial)

        objective = derivatives.log_likelihood - penalty(parameters)
        trial_objective = trial_derivatives.log_likelihood - penalty(trial)
        accepted = running & (
            trial_objective
            >= objective - _LIKELIHOOD_TOLERANCE * (1 + np.abs(objective))
        )
        for current, candidate in zip(
            [parameters, *derivatives], [trial, *trial_derivatives], strict=True
        ):
            current[accepted] = candidate[accepted]
        step_length = np.where(accepted, 1, step_length / 2)
    return Optimum(parameters, derivatives, converged, exhausted=running)
