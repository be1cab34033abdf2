"""Aggregate model input rows into weighted cells.

A panel repeats each country's indicators for every tool. Rows with identical model inputs are
grouped into one weighted cell, which leaves the estimates unchanged and makes each later pass
several times cheaper. The input is scanned once; all downstream work uses the cached cells.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr, lit

from panelwright.functions.expressions import (
    array_of,
    literal,
    array_per_column,
    quoted,
)
from panelwright.operators.columns import find_existing_columns
from panelwright.operators.distributions import outcome_class
from panelwright.operators.moments import Scale
from panelwright.operators.screening import Correlations
from panelwright.runtime import cached, parallelism, create_small_dataframe

# Bounds on the target number of cells per task. The minimum amortizes task startup overhead.
MIN_TASK_CELLS = 20_000
MAX_TASK_CELLS = 1_000_000

_SIDE = "_side"


@dataclass(frozen=True)
class Cells:
    """Cached cells with ``count``, ``n_rows`` and ``n_active`` columns, plus summary statistics.

    ``level`` names the fixed-effect column, and ``level_rows`` holds the row count per level.
    ``separating`` lists the regressors whose ranges for outcomes 0 and 1 don't overlap.
    """

    frame: DataFrame
    level: str | None
    level_rows: dict[str, int]
    n_cells: int
    n_rows: int
    n_active: int
    scales: dict[str, Scale]
    correlations: Correlations
    separating: list[str]

    @property
    def levels(self) -> list[str]:
        """The distinct values of ``level`` in code point order."""
        return sorted(self.level_rows)

    @property
    def task_cells(self) -> int:
        """The target number of cells per task. Larger groups are split across tasks."""
        cells_per_task = math.ceil(self.n_cells / parallelism(self.frame.sparkSession))
        return min(max(cells_per_task, MIN_TASK_CELLS), MAX_TASK_CELLS)

    @property
    def n_tasks(self) -> int:
        """The target number of tasks for a pass over the cells."""
        return max(1, math.ceil(self.n_cells / self.task_cells))

    def large_groups(self, key: str, threshold: int | None = None) -> list[str]:
        """Return non-null ``key`` values with over ``threshold`` cells (default ``task_cells``)."""
        threshold = self.task_cells if threshold is None else threshold
        if self.n_cells <= threshold:
            return []
        group_sizes_df = self.frame.groupBy(key).agg(F.count("*").alias("n_cells"))
        large_df = group_sizes_df.where(
            f"isnotnull({quoted(key)}) and n_cells > {threshold}"
        )
        return sorted(row[0] for row in large_df.collect())

    def with_level_no(self) -> DataFrame:
        """Return the cells with a ``level_no`` column holding the level index."""
        if self.level is None:
            return self.frame.withColumn("level_no", lit(0))
        return numbered(self.frame, self.level, self.levels, "level_no")

    def block_columns(self, regressors: Sequence[str]) -> list[str]:
        """Return SQL for the block columns after the group index, with standardized regressors."""
        z_scores = (
            f"{self.scales[name].z_score(name)} as {quoted(name)}"
            for name in regressors
        )
        return ["level_no", "n_rows", "n_active", "count", *z_scores]


def numbered(
    df: DataFrame, column: str, values: Sequence[str], number: str, how: str = "inner"
) -> DataFrame:
    """Add the index of ``column`` in ``values``, which must be small enough to broadcast."""
    schema = f"{quoted(column)} {dict(df.dtypes)[column]}, {number} int"
    lookup_df = create_small_dataframe(
        df.sparkSession, ((value, i) for i, value in enumerate(values)), schema
    )
    return df.join(broadcast(lookup_df), column, how)


@contextmanager
def collapse(
    rows: DataFrame,
    regressors: Sequence[str],
    active: Column | None = None,
    count: Column | None = None,
    level: str | None = None,
    keys: Sequence[str] = (),
    outcome: str | None = None,
) -> Iterator[Cells]:
    """Aggregate ``rows`` into cached cells. The referenced columns must have no missing values.

    ``active`` is the logit outcome and ``count`` is the count or linear model outcome; pass only
    those that will be fitted. ``keys`` are additional grouping columns. If ``outcome`` is given,
    regressors that perfectly separate its classes 0 and 1 are detected in the same pass.
    """
    level_cols = [level] if level else []
    class_cols = [outcome_class(outcome).alias(_SIDE)] if outcome else []
    count = (lit(0.0) if count is None else count).alias("count")
    frame = rows.groupBy(*level_cols, *keys, *class_cols, *regressors, count).agg(
        F.count("*").alias("n_rows"),
        count_if(lit(False) if active is None else active).alias("n_active"),
    )
    with cached(frame):
        summary_df = frame.groupBy(
            *level_cols, *find_existing_columns(frame, [_SIDE])
        ).agg(
            expr("count(*) as n_cells"),
            expr("sum(n_rows) as n_rows"),
            expr("sum(n_active) as n_active"),
            array_per_column(
                "struct(sum(n_rows * {0}), min({0}), max({0}))", regressors
            ).alias("x"),
        )
        summaries = summary_df.where("n_cells > 0").collect()
        means = {name: _mean(summaries, i) for i, name in enumerate(regressors)}
        scales, correlations = _compute_scales_and_correlations(frame, means)
        separating = [
            name
            for i, name in enumerate(regressors)
            if outcome and _has_separation(summaries, i)
        ]
        yield Cells(
            frame=frame,
            level=level,
            level_rows=_count_rows_per_level(summaries, level) if level else {},
            n_cells=sum(row.n_cells for row in summaries),
            n_rows=sum(row.n_rows for row in summaries),
            n_active=sum(row.n_active for row in summaries),
            scales=scales,
            correlations=correlations,
            separating=separating,
        )


def _count_rows_per_level(summaries: Sequence[Row], level: str) -> dict[str, int]:
    row_counts = Counter()
    for row in summaries:
        row_counts[row[level]] += row.n_rows
    return dict(row_counts)


def _has_separation(summaries: Sequence[Row], index: int) -> bool:
    """Return whether a regressor's per-class ranges are disjoint, or an outcome class is absent."""
    bounds = [
        [x for row in summaries if row[_SIDE] == y for x in row.x[index][1:]]
        for y in (0, 1)
    ]
    return not all(bounds) or max(map(min, bounds)) > min(map(max, bounds))


def _mean(summaries: Sequence[Row], index: int) -> float:
    """Return a regressor's mean, exact for a constant so its standard deviation is exactly 0."""
    if not summaries:
        return 0.0
    sums, minima, maxima = zip(*(row.x[index] for row in summaries), strict=True)
    if min(minima) == max(maxima):
        return float(minima[0])
    return sum(sums) / sum(row.n_rows for row in summaries)


def _compute_scales_and_correlations(
    frame: DataFrame, means: dict[str, float]
) -> tuple[dict[str, Scale], Correlations]:
    names = list(means)
    centered = {
        name: f"({quoted(name)} - {literal(mean)})" for name, mean in means.items()
    }
    pairs = [(name, other) for i, name in enumerate(names) for other in names[: i + 1]]
    covariance_expr = array_of(
        f"coalesce(sum(n_rows * {centered[a]} * {centered[b]}) / sum(n_rows), 0D)"
        for a, b in pairs
    )
    covariance = dict(zip(pairs, frame.agg(covariance_expr).first()[0], strict=True))
    stddev = {name: math.sqrt(covariance[name, name]) for name in names}
    correlations = {
        (a, b): covariance[a, b] / scale if (scale := stddev[a] * stddev[b]) else None
        for a, b in pairs
    }
    return {name: Scale(means[name], stddev[name]) for name in names}, correlations
