"""How well a score ranks active rows above inactive ones.

The exact operators take *score counts*: rows of ``score``, ``n_active`` and ``n_inactive``
beside any grouping columns. Equal scores are merged first, so a score that a third of all rows
share is one row by the time anything is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, expr, lit

from panelwright.functions.expressions import literal, quoted
from panelwright.operators.ordering import (
    SLICE,
    RangePartitioner,
    add_running_totals,
    cumulative_window,
)
from panelwright.operators.reshape import aggregate_columns, melt
from panelwright.runtime import materialize

_COUNT_COLUMNS = ("n_active", "n_inactive")


def count_variable_scores(
    df: DataFrame, groups: Sequence[str], variables: Sequence[str], active: Column
) -> DataFrame:
    """Score counts in which each variable is a score, over the rows that have it and an outcome."""
    flag = active.cast("int")
    rows = df.where(active.isNotNull()).withColumns(
        {"n_active": flag, "n_inactive": 1 - flag}
    )
    scores = melt(rows, [*groups, *_COUNT_COLUMNS], variables, "variable", "score")
    return scores.where("score is not null")


def _sums(names: Sequence[str]) -> list[Column]:
    return [
        expr(f"coalesce(sum({quoted(name)}), 0) as {quoted(name)}") for name in names
    ]


def roc_points(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The whole ROC curve of each group: one point per distinct score, highest first."""
    return _select_roc_points(_compute_running_counts(counts, groups), groups)


def compute_roc_and_auc(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One ROC curve and the ``auc`` under it, from a single sort of the scores."""
    running = materialize(_compute_running_counts(counts, []))
    trapezoids = "sum(n_inactive * (running_n_active - n_active / 2))"
    area = f"try_divide({trapezoids}, double(sum(n_active)) * sum(n_inactive)) as auc"
    return _select_roc_points(running, []), running.selectExpr(area)


def _compute_running_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    scores = counts.groupBy(*groups, "score").agg(
        *_sums(_COUNT_COLUMNS), lit(1).alias("point")
    )
    return add_running_totals(
        scores, groups, [-col("score")], ["point", *_COUNT_COLUMNS]
    )


def _select_roc_points(running: DataFrame, groups: Sequence[str]) -> DataFrame:
    return running.selectExpr(
        *groups,
        "running_point as point_no",
        "score as threshold",
        "running_n_active as true_positives",
        "running_n_inactive as false_positives",
        "try_divide(running_n_active, total_n_active) as tpr",
        "try_divide(running_n_inactive, total_n_inactive) as fpr",
    )


def exact_auc(
    counts: DataFrame, groups: Sequence[str] = (), also_sum: Sequence[str] = ()
) -> DataFrame:
    """Per group, the share of (active, inactive) pairs that the score orders rightly.

    Ties count half, and ``auc`` is null without any pair. No pair is ever formed: an active row
    beats the inactive rows below it in its own slice of scores and all those in lower slices.
    The columns in ``also_sum`` are totalled along the way.
    """
    sums = _sums([*_COUNT_COLUMNS, *also_sum])
    slices = RangePartitioner(counts, [*groups, "score"])
    sliced = slices.numbered(counts.groupBy(*groups, "score").agg(*sums))
    through_score = F.sum("n_inactive").over(
        cumulative_window([*groups, SLICE], ["score"])
    )
    per_slice = (
        slices.dealt(sliced)
        .withColumn("not_above", through_score)
        .groupBy(*groups, SLICE)
        .agg(*sums, expr("sum(n_active * (not_above - n_inactive / 2)) as wins"))
    )
    through_slice = F.sum("n_inactive").over(cumulative_window(groups, [SLICE]))
    wins = "sum(wins + n_active * double(not_above - n_inactive))"
    return (
        per_slice.withColumn("not_above", through_slice)
        .groupBy(*groups)
        .agg(
            *sums,
            expr(f"try_divide({wins}, double(sum(n_active)) * sum(n_inactive)) as auc"),
        )
    )


def approx_auc(
    df: DataFrame, variables: Sequence[str], active: Column, error: float
) -> DataFrame:
    """Each variable's AUC to within ``error``, in one pass that shuffles only sketches.

    Both classes are replaced by evenly spaced quantiles. That moves either distribution function
    by at most half a spacing plus the sketch's rank error, and the AUC by no more than the two
    shifts together.
    """
    points = math.ceil(2 / error)
    accuracy = math.ceil(8 / error)
    # One text literal is analyzed much faster than a thousand numbers per aggregate.
    shares = literal(" ".join(str((i + 0.5) / points) for i in range(points)))
    quantiles = (
        f"percentile_approx({{0}}, split({shares}, ' ')::array<double>, {accuracy})"
    )
    sketched = aggregate_columns(
        df.withColumn("_active", active),
        [],
        variables,
        "variable",
        {
            "n_active": "count({0}) filter (where _active)",
            "n_inactive": "count({0}) filter (where not _active)",
            "active": f"{quantiles} filter (where _active)",
            "inactive": f"{quantiles} filter (where not _active)",
        },
    )
    sides = sketched.selectExpr(
        "variable",
        *_COUNT_COLUMNS,
        "stack(2, true, active, false, inactive) as (active, quantiles)",
    )
    by_score = Window.partitionBy("variable").orderBy("score")
    inactive = count_if(~col("active"))
    beaten = inactive.over(by_score) - inactive.over(by_score.rangeBetween(0, 0)) / 2
    auc = f"avg(beaten) filter (where active) / {points}"
    return (
        sides.select(
            "variable",
            *_COUNT_COLUMNS,
            "active",
            explode_outer("quantiles").alias("score"),
        )
        .withColumn("beaten", beaten)
        .groupBy("variable", *_COUNT_COLUMNS)
        .agg(expr(f"if(least(n_active, n_inactive) > 0, {auc}, null) as auc"))
    )
