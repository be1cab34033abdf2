"""Two-way fixed effects models with too many levels for a dense information matrix.

The model and Newton steps match :mod:`two_way`; only the linear algebra differs. The information
matrix of the *shared* effects (levels first, then large entities) is never materialized. The system
is solved by conjugate gradients, where each matrix-vector product takes one pass over the blocks,
so memory use and network traffic grow only linearly with the number of levels.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

from panelwright.errors import ConvergenceError
from panelwright.models.blocks import Block, BlockAggregator, sum_by
from panelwright.models.entity_effects import compute_profiled_terms
from panelwright.models.likelihood import Derivatives, Family
from panelwright.models.newton import (
    Optimum,
    Step,
    find_independent_slopes,
    check_step_convergence,
    maximize,
    safe_reciprocal,
    solve,
)

# Convergence threshold for a system's squared residual, relative to that system's scale.
_RESIDUAL_TOLERANCE = 1e-22


def fit_many_levels(
    aggregate: BlockAggregator,
    family: Family,
    n_regressors: int,
    n_levels: int,
    n_large: int,
) -> tuple[Optimum, np.ndarray]:
    """Return the optimum, with slopes as its leading parameters, and a mask of identified slopes."""
    identified = np.full((1, n_regressors), True)

    def evaluate(parameters: np.ndarray) -> Derivatives:
        return Derivatives(
            *aggregate(partial(_compute_derivatives, family, parameters[0], n_levels))
        )

    def compute_step(
        groups: np.ndarray, derivatives: Derivatives, now: np.ndarray
    ) -> Step:
        cross = derivatives.cross_information[0]
        score = derivatives.effect_score[0]
        diagonal = derivatives.effect_information
        cg_solutions = conjugate_gradients(
            lambda vectors: aggregate(
                partial(_information_vector_product, family, now[0], n_levels, vectors)
            )[0],
            np.vstack([cross.T, score]),
            diagonal[0],
            np.append(derivatives.slope_scale, diagonal.sum()),
        )
        loading = cg_solutions[:-1]
        effect_step = cg_solutions[-1]
        slope_derivatives = derivatives._replace(
            slope_score=derivatives.slope_score - loading @ score,
            slope_information=derivatives.slope_information - loading @ cross,
            cross_information=0 * derivatives.cross_information,
        )
        if not now.any():
            identified[:] = find_independent_slopes(slope_derivatives)
        solution = solve(slope_derivatives, identified)
        slope_step = solution.change[:, :n_regressors]
        change = np.hstack([slope_step, effect_step - slope_step @ loading])
        gain = change @ np.append(derivatives.slope_score, score)
        return check_step_convergence(
            solution._replace(change=change, gain=gain), derivatives, now
        )

    start = np.zeros((1, n_regressors + n_levels + n_large))
    return maximize(evaluate, start, evaluate(start), compute_step), identified[0]


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Solve a consistent, positive semidefinite system for each row of ``rhs``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    preconditioner = safe_reciprocal(diagonal)
    direction = residual * preconditioner
    sq_norm = residual**2 @ preconditioner
    # In exact arithmetic, convergence takes at most one iteration per unknown.
    for _ in range(2 * len(diagonal) + 10):
        if not (unconverged := sq_norm > _RESIDUAL_TOLERANCE * scales).any():
            return solution
        product = matvec(direction)
        step_length = (
            unconverged * sq_norm * safe_reciprocal((direction * product).sum(axis=1))
        )[:, None]
        solution = solution + step_length * direction
        residual = residual - step_length * product
        sq_norm, prev_sq_norm = residual**2 @ preconditioner, sq_norm
        direction = (
            residual * preconditioner
            + (sq_norm * safe_reciprocal(prev_sq_norm))[:, None] * direction
        )
    raise ConvergenceError(
        "the level effects were not solved within the limit of passes"
    )


class _LinearizedBlock:
    """A block linearized at the given parameters, with its local entity effects profiled out."""

    def __init__(
        self, family: Family, parameters: np.ndarray, n_levels: int, block: Block
    ):
        slopes, level_effects, large_effects = np.split(
            parameters, np.cumsum([len(block.x), n_levels])
        )
        self.block = block
        self.n_levels = n_levels
        self.n_large = len(large_effects)
        self.n_entities = max(self.n_large, block.group.max(initial=-1) + 1)
        self.terms = compute_profiled_terms(
            family, block, slopes @ block.x + level_effects[block.level], large_effects
        )

    def weighted_within(self, values: np.ndarray) -> np.ndarray:
        """Demean each row of per-cell values within block-local entities, then apply cell weights."""
        group = self.block.group
        weight = self.terms.weight
        means = sum_by(group, weight * values, self.n_entities).T
        means *= safe_reciprocal(sum_by(group, weight, self.n_entities))
        means[:, : self.n_large] = 0
        return weight * (values - means[:, group])

    def per_effect(self, values: np.ndarray) -> np.ndarray:
        """Sum each row of per-cell values by shared effect."""
        level_sums = np.array(
            [np.bincount(self.block.level, row, self.n_levels) for row in values]
        )
        large_sums = sum_by(self.block.group, values, self.n_entities)[: self.n_large].T
        return np.hstack([level_sums.reshape(len(values), self.n_levels), large_sums])

    def per_cell(self, effects: np.ndarray) -> np.ndarray:
        """Sum the shared effects that apply to each cell, for each row of ``effects``."""
        entity_effects = np.pad(
            effects[:, self.n_levels :], [(0, 0), (0, self.n_entities)]
        )
        return effects[:, self.block.level] + entity_effects[:, self.block.group]


def _compute_derivatives(
    family: Family, now: np.ndarray, n_levels: int, block: Block
) -> Derivatives:
    linearized = _LinearizedBlock(family, now, n_levels, block)
    terms = linearized.terms
    x_within = linearized.weighted_within(block.x)
    return Derivatives(
        log_likelihood=terms.log_likelihood.sum(keepdims=True),
        slope_score=(block.x @ terms.score)[None],
        slope_information=(x_within @ block.x.T)[None],
        slope_scale=(block.x**2 @ terms.weight)[None],
        effect_score=linearized.per_effect(terms.score[None]),
        effect_information=linearized.per_effect(terms.weight[None]),
        cross_information=linearized.per_effect(x_within).T[None],
    )


def _information_vector_product(
    family: Family, now: np.ndarray, n_levels: int, vectors: np.ndarray, block: Block
) -> list[np.ndarray]:
    linearized = _LinearizedBlock(family, now, n_levels, block)
    return [
        linearized.per_effect(linearized.weighted_within(linearized.per_cell(vectors)))
    ]
