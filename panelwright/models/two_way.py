"""Two-way fixed effects models, with one effect per entity and per level (e.g. country and period).

The number of entities grows with the data, so their effects cannot be broadcast as parameters.
An entity that fits in one task is packed into a single block, and each pass solves for its effect
locally, given the slopes and level effects. Only the few entities too large for one task are split
across blocks and given a shared parameter. The estimates match those of the full dummy-variable
regression.

Within a block, ``group`` indexes the entities: large entities first, then block-local ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from panelwright.errors import ConvergenceError
from panelwright.functions.expressions import quoted
from panelwright.models import likelihood
from panelwright.models.blocks import (
    PACKED_SCHEMA,
    Block,
    BlockFunction,
    BlockAggregator,
    distributed_total,
    pack_array,
    sum_by,
)
from panelwright.models.cells import MIN_TASK_CELLS, Cells, numbered
from panelwright.models.entity_effects import sum_outcomes, compute_profiled_terms
from panelwright.models.estimators import Design, fit_least_squares, fit_logit
from panelwright.models.likelihood import Derivatives, Family, LevelTotals
from panelwright.models.many_levels import fit_many_levels
from panelwright.models.newton import safe_reciprocal

# Up to this limit, each step sums a dense level-by-level matrix in one pass; above it, see :mod:`many_levels`.
MAX_DENSE_LEVELS = 400


class TwoWayFit(NamedTuple):
    """Estimated slopes (NaN without a unique finite solution) and estimation sample sizes."""

    slopes: dict[str, float]
    n_rows: int
    n_entities: int
    n_levels: int
    r_squared: float = math.nan


class _SampleTotals(NamedTuple):
    """Totals per level and large entity in the retained sample, and the count of small entities."""

    levels: LevelTotals
    large: LevelTotals
    n_small: int


def two_way_logit(cells: Cells, entity: str, regressors: Sequence[str]) -> TwoWayFit:
    """Fit an unconditional logit after dropping entities and levels with a constant outcome.

    Dropping one can leave another with a constant outcome, so filtering repeats until none remain.
    """
    with _entity_blocks(cells, entity, regressors) as (aggregate_all, n_large):
        retained_mask = np.full(len(cells.levels) + n_large, True)
        while True:
            total = partial(
                _sum_over_retained,
                aggregate_all,
                *np.split(retained_mask, [len(cells.levels)]),
            )
            sample_totals = _compute_sample_totals(total, len(cells.levels), n_large)
            varying_mask = np.concatenate(
                [
                    _has_both_outcomes(sample_totals.levels),
                    _has_both_outcomes(sample_totals.large),
                ]
            )
            if (varying_mask == retained_mask).all():
                break
            retained_mask = varying_mask
        return _fit(total, sample_totals, likelihood.logit, regressors)[0]


def two_way_least_squares(
    cells: Cells, entity: str, regressors: Sequence[str]
) -> TwoWayFit:
    """Fit a two-way least squares regression of the count on an unbalanced panel."""
    with _entity_blocks(cells, entity, regressors) as (total, n_large):
        sample_totals = _compute_sample_totals(total, len(cells.levels), n_large)
        fit, residual_sum = _fit(total, sample_totals, likelihood.gaussian, regressors)
    totals = sample_totals.levels
    total_sum_squares = totals.count_squared.sum() - totals.count.sum() ** 2 / max(
        cells.n_rows, 1
    )
    r_squared = (
        1 - residual_sum / total_sum_squares if total_sum_squares > 0 else math.nan
    )
    return fit._replace(r_squared=r_squared)


@contextmanager
def _entity_blocks(
    cells: Cells, entity: str, regressors: Sequence[str]
) -> Iterator[tuple[BlockAggregator, int]]:
    """Partition cells into blocks by entity; yield an aggregator and the number of large entities."""
    large = cells.large_groups(entity)
    # The last level is the baseline, so sort the largest last. With a tiny baseline, rounding
    # error from all the other levels would be mistaken for information.
    levels_by_size = sorted(cells.levels, key=cells.level_rows.get)
    indexed_df = numbered(cells.frame, cells.level, levels_by_size, "level_no")
    design_df = numbered(indexed_df, entity, large, "large_no", "left").selectExpr(
        quoted(entity),
        "coalesce(large_no, -1) as large_no",
        *cells.block_columns(regressors),
    )
    entity_hash = xxhash64(entity)
    row_hash = xxhash64(*design_df.columns)
    block_hash = when(col("large_no") < 0, entity_hash).otherwise(row_hash)
    n_blocks = max(cells.n_tasks, math.ceil(cells.n_cells / MIN_TASK_CELLS))
    n_large = len(large)
    blocks = (
        design_df.withColumn("block", pmod(block_hash, lit(n_blocks)).cast("int"))
        .repartitionById(cells.n_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _pack_entities(n_large, block.drop_columns("block")),
            PACKED_SCHEMA,
        )
    )
    with distributed_total(blocks, len(regressors), cells.n_tasks) as total:
        yield total, n_large


def _pack_entities(n_large: int, cells: pa.Table) -> pa.Table:
    entity, large_no, *value_columns = cells.columns
    local_no = n_large + np.asarray(
        pc.dictionary_encode(entity.combine_chunks()).indices
    )
    group = np.where(np.asarray(large_no) < 0, local_no, large_no)
    return pa.Table.from_batches([pack_array(Block.of([group, *value_columns]).matrix)])


def _has_both_outcomes(totals: LevelTotals) -> np.ndarray:
    return (totals.n_active > 0) & (totals.n_active < totals.n_rows)


def _sum_over_retained(
    total: BlockAggregator,
    levels: np.ndarray,
    large: np.ndarray,
    function: BlockFunction,
) -> list[np.ndarray]:
    """Sum over the retained levels and large entities, and small entities with both outcomes."""

    def filter_and_apply(block: Block) -> Sequence[np.ndarray]:
        block = block.where(levels[block.level])
        entity_mask = _has_both_outcomes(sum_outcomes(block.group, len(large), block))
        entity_mask[: len(large)] = large
        return function(block.where(entity_mask[block.group]))

    return total(filter_and_apply)


def _compute_sample_totals(
    total: BlockAggregator, n_levels: int, n_large: int
) -> _SampleTotals:
    def compute_block_totals(block: Block) -> list[np.ndarray]:
        entity_totals = np.array(sum_outcomes(block.group, n_large, block))
        n_small = np.array(np.count_nonzero(entity_totals[0, n_large:]))
        level_totals = np.array(sum_outcomes(block.level, n_levels, block))
        return [level_totals, entity_totals[:, :n_large], n_small]

    level_totals, large_totals, n_small = total(compute_block_totals)
    return _SampleTotals(
        LevelTotals(*level_totals), LevelTotals(*large_totals), int(n_small)
    )


def _fit(
    total: BlockAggregator,
    sample_totals: _SampleTotals,
    family: Family,
    regressors: Sequence[str],
) -> tuple[TwoWayFit, float]:
    """Return the fit and its residual sum of squares (NaN except for least squares)."""
    n_levels = len(sample_totals.levels.n_rows)
    n_large = len(sample_totals.large.n_rows)
    n_regressors = len(regressors)
    if n_levels > MAX_DENSE_LEVELS:
        fit, identified = fit_many_levels(
            total, family, n_regressors, n_levels, n_large
        )
        slopes = fit.parameters[0, :n_regressors]
        residual_sum = -2 * fit.derivatives.log_likelihood
    else:
        # Put level dummies first among the slopes so that collinear ones become the baselines.
        large_totals = LevelTotals(*(values[None] for values in sample_totals.large))
        estimator = fit_logit if family is likelihood.logit else fit_least_squares
        fit = estimator(
            Design(total, large_totals, n_levels + n_regressors, _compute_derivatives)
        )
        slopes = fit.slopes[0, n_levels:]
        identified = fit.identified[0, n_levels:]
        residual_sum = fit.residual_sum
    if np.any(fit.exhausted):
        raise ConvergenceError("the two-way model ran out of passes")
    solved = fit.converged[0] and identified.all()
    result = TwoWayFit(
        slopes=dict(zip(regressors, np.where(solved, slopes, np.nan), strict=True)),
        n_rows=int(sample_totals.levels.n_rows.sum()),
        n_entities=sample_totals.n_small
        + int(np.count_nonzero(sample_totals.large.n_rows)),
        n_levels=int(np.count_nonzero(sample_totals.levels.n_rows)),
    )
    return result, residual_sum[0] if family is likelihood.gaussian else math.nan


def _compute_derivatives(
    family: Family, slopes: np.ndarray, effects: np.ndarray, block: Block
) -> Derivatives:
    """Compute a block's contribution to the derivatives, profiling out its local entity effects."""
    n_large = effects.shape[1]
    n_levels = slopes.shape[1] - len(block.x)
    n_entities = max(n_large, block.group.max(initial=-1) + 1)
    offset = slopes[0, block.level] + slopes[0, n_levels:] @ block.x
    terms = compute_profiled_terms(family, block, offset, effects[0])

    weighted_x = terms.weight * block.x
    entity_level_weight = sum_by(
        block.group * n_levels + block.level, terms.weight, n_entities * n_levels
    )
    entity_level_weight = entity_level_weight.reshape(n_entities, n_levels)
    level_cross = np.array(
        [np.bincount(block.level, row, n_levels) for row in weighted_x]
    )
    information = np.block(
        [
            [np.diag(entity_level_weight.sum(axis=0)), level_cross.T],
            [level_cross, weighted_x @ block.x.T],
        ]
    )
    score = np.concatenate(
        [np.bincount(block.level, terms.score, n_levels), block.x @ terms.score]
    )
    cross = np.hstack(
        [entity_level_weight, sum_by(block.group, weighted_x, n_entities)]
    )
    entity_weight = entity_level_weight.sum(axis=1)
    absorbed = (cross[n_large:].T * safe_reciprocal(entity_weight[n_large:])) @ cross[
        n_large:
    ]
    return Derivatives(
        log_likelihood=terms.log_likelihood.sum(keepdims=True),
        slope_score=score[None],
        slope_information=(information - absorbed)[None],
        slope_scale=np.diag(information)[None],
        effect_score=sum_by(block.group, terms.score, n_entities)[None, :n_large],
        effect_information=entity_weight[None, :n_large],
        cross_information=cross[None, :n_large],
    )
