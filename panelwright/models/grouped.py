"""Fit a separate model per group, handling high-cardinality and skewed grouping keys.

Small groups are fitted within their partition after a single shuffle. Each task processes them in
batches, so memory usage doesn't depend on the number of groups in the partition. Large groups stay
distributed and are fitted together by distributed aggregation. Both paths run the same estimators
and produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelwright.functions.expressions import quoted
from panelwright.models.blocks import Block, distributed_total, local_total, pack_blocks
from panelwright.models.cells import Cells, numbered
from panelwright.models.estimators import Design, Estimator, Fit
from panelwright.models.pooled import term_names
from panelwright.operators.merge import union_tables
from panelwright.runtime import materialize, settings

# Maps each model name to estimators in fallback order. The first with a unique solution is used.
Models = Mapping[str, Sequence[Estimator]]

NO_FIT = "none"
LARGE_GROUPS_PER_FIT = 1024

# Groups above this cell count are large. A batch of small groups is flushed once it reaches it.
BATCH_CELLS = 100_000

# Each group allocates its own matrices, so the number of groups per batch is also capped.
BATCH_GROUPS = 2048

# Packed blocks are large rows. Without this limit, Python would receive a whole partition at once.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_CELLS_PER_CHUNK = 20_000
_RESULT_SCHEMA = (
    "model string, method string, term string, coef double, std_error double, p_value double,"
    " is_unique boolean, alpha double, log_likelihood double, n_obs bigint, activations bigint,"
    " ran_out_of_passes boolean"
)


def fit_by_group(
    cells: Cells, key: str, regressors: Sequence[str], models: Models
) -> DataFrame:
    """Fit each model with an intercept, returning a row per non-null ``key``, model and term.

    ``method`` names the estimator used, or is ``none`` if the last fallback did not converge.
    The last estimator's result is kept even with collinear regressors, whose estimates are null.
    ``ran_out_of_passes`` is true if an estimator hit its iteration limit without ruling out a fit.
    """
    spark = cells.frame.sparkSession
    large_keys = cells.large_groups(key, min(cells.task_cells, BATCH_CELLS))
    schema = f"{quoted(key)} {dict(cells.frame.dtypes)[key]}, {_RESULT_SCHEMA}"
    report = partial(_fit_and_report, key, term_names(regressors, []), models)
    cells_df = (
        cells.with_level_no()
        .where(col(key).isNotNull())
        .selectExpr(quoted(key), *cells.block_columns(regressors))
    )

    small_group_fits_df = (
        numbered(cells_df, key, large_keys, "group_no", "left_anti")
        .repartition(cells.n_tasks, key)
        .sortWithinPartitions(key)
        .mapInArrow(partial(_fit_batches, report), schema)
    )
    results = [materialize(small_group_fits_df)]
    for start in range(0, len(large_keys), LARGE_GROUPS_PER_FIT):
        batch_keys = large_keys[start : start + LARGE_GROUPS_PER_FIT]
        batch_df = numbered(cells_df, key, batch_keys, "group_no").select(
            "group_no", *cells_df.columns[1:]
        )
        blocks_df = pack_blocks(batch_df.coalesce(cells.n_tasks))
        with (
            settings(spark, _SMALL_ARROW_BATCH_CONF),
            distributed_total(blocks_df, len(regressors), cells.n_tasks) as aggregate,
        ):
            fit_table = report(
                pa.array(batch_keys),
                Design.of(aggregate, len(batch_keys), 1, len(regressors)),
            )
        results.append(spark.createDataFrame(fit_table, schema))
    return union_tables(results)


def _fit_batches(
    report: Callable[[pa.Array, Design], pa.Table], cells: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_group(cells):
        yield from _fit_in_task(report, batch).to_batches()


def _rebatch_by_group(cells: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch cells on group boundaries. The input must be sorted by its first column."""
    buffer, n_cells, last_key = [], 0, None
    for batch in cells:
        runs = pc.run_end_encode(batch.column(0))
        start = 0
        for key, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            if key != last_key and (
                n_cells >= BATCH_CELLS or len(buffer) >= BATCH_GROUPS
            ):
                yield pa.Table.from_batches(buffer)
                buffer, n_cells = [], 0
            buffer.append(batch[start:end])
            n_cells = n_cells + end - start
            last_key = key
            start = end
    if buffer:
        yield pa.Table.from_batches(buffer)


def _fit_in_task(
    report: Callable[[pa.Array, Design], pa.Table], cells: pa.Table
) -> pa.Table:
    groups = pc.dictionary_encode(cells.column(0).combine_chunks())
    block = Block.of([groups.indices, *cells.columns[1:]])
    aggregate = partial(local_total, block.pieces(_CELLS_PER_CHUNK))
    return report(
        groups.dictionary, Design.of(aggregate, len(groups.dictionary), 1, len(block.x))
    )


def _fit_and_report(
    key: str, terms: Sequence[str], models: Models, names: pa.Array, design: Design
) -> pa.Table:
    """Fit every model, falling back to the next estimator for groups without a unique solution."""
    tables = []
    for model, estimators in models.items():
        pending = np.full(len(names), True)
        exhausted = np.full(len(names), False)
        for estimator in estimators:
            if not pending.any():
                break
            fit = estimator(design.only(pending))
            accepted = pending if estimator is estimators[-1] else pending & fit.unique
            groups = np.flatnonzero(accepted)
            indices = groups.repeat(len(terms))
            exhausted = exhausted | fit.exhausted
            columns = {key: names.take(indices)} | _build_result_columns(
                model, terms, design, fit, groups
            )
            tables.append(pa.table(columns | {"ran_out_of_passes": exhausted[indices]}))
            pending = pending & ~accepted
    return pa.concat_tables(tables)


def _build_result_columns(
    model: str, terms: Sequence[str], design: Design, fit: Fit, groups: np.ndarray
) -> dict[str, pa.Array]:
    """Build the result columns for ``groups``, with one row per group and term."""
    coef, std_error, p_value = fit.estimates()
    alpha = np.nan if fit.alpha is None else fit.alpha
    column_values = {
        "model": model,
        "method": np.where(fit.converged, fit.method, NO_FIT)[:, None],
        "term": terms,
        "coef": coef,
        "std_error": std_error,
        "p_value": p_value,
        "is_unique": fit.unique[:, None],
        "alpha": np.where(fit.converged, alpha, np.nan)[:, None],
        "log_likelihood": np.where(fit.converged, fit.log_likelihood, np.nan)[:, None],
        "n_obs": design.totals.n_rows.astype(np.int64),
        "activations": design.totals.n_active.astype(np.int64),
    }
    return {
        name: pa.array(
            np.broadcast_to(values, coef.shape)[groups].ravel(), from_pandas=True
        )
        for name, values in column_values.items()
    }
