"""Solve for the fixed effects of entities that are fully contained in a single block."""

from __future__ import annotations

import numpy as np

from panelwright.models import likelihood
from panelwright.models.blocks import Block, sum_by
from panelwright.models.likelihood import Family, LevelTotals, LikelihoodTerms
from panelwright.models.newton import safe_reciprocal

_EFFECT_TOLERANCE = 1e-12
_MAX_EFFECT_STEPS = 200


def sum_outcomes(index: np.ndarray, size: int, block: Block) -> LevelTotals:
    """Sum the outcomes for each value of ``index``."""
    return LevelTotals(
        *(
            np.bincount(index, values, size)
            for values in likelihood.compute_outcome_contributions(block)
        )
    )


def compute_profiled_terms(
    family: Family, block: Block, offset: np.ndarray, large_effects: np.ndarray
) -> LikelihoodTerms:
    """Compute likelihood terms given the large entities' effects, profiling out the others."""
    n_entities = max(len(large_effects), block.group.max(initial=-1) + 1)
    is_local = block.group >= len(large_effects)
    local_effects = _solve_entity_effects(
        family, block.where(is_local), offset[is_local], n_entities
    )
    return family(
        block,
        offset
        + np.concatenate([large_effects, local_effects[len(large_effects) :]])[
            block.group
        ],
    )


def _solve_entity_effects(
    family: Family, block: Block, offset: np.ndarray, n_entities: int
) -> np.ndarray:
    """Solve for each entity's effect by Newton's method, bisecting if a step leaves the bracket."""
    totals = sum_outcomes(block.group, n_entities, block)
    inv_n_rows = safe_reciprocal(totals.n_rows)
    effects = -sum_by(block.group, block.n_rows * offset, n_entities) * inv_n_rows
    if family is likelihood.gaussian:
        return effects + totals.count * inv_n_rows

    effects += np.log((totals.n_active + 0.5) / (totals.n_rows - totals.n_active + 0.5))
    low = np.full(n_entities, -np.inf)
    high = np.full(n_entities, np.inf)
    for iteration in range(_MAX_EFFECT_STEPS):
        terms = family(block, offset + effects[block.group])
        score, weight = sum_by(
            block.group, np.array([terms.score, terms.weight]), n_entities
        ).T
        step = np.clip(
            score / np.maximum(weight, 1e-300), -2.0 - iteration, 2.0 + iteration
        )
        low = np.where(score > 0, effects, low)
        high = np.where(score < 0, effects, high)
        error_estimate = np.minimum(np.abs(step), high - low)
        if (error_estimate <= _EFFECT_TOLERANCE * (1 + np.abs(effects))).all():
            return effects
        effects = effects + step
        out_of_bounds = (effects < low) | (effects > high)
        effects[out_of_bounds] = (low[out_of_bounds] + high[out_of_bounds]) / 2
    raise ArithmeticError(
        f"the entity effects were not found in {_MAX_EFFECT_STEPS} steps"
    )
