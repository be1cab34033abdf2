"""Screen model variables for collinearity and perfect separation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelwright.functions.expressions import array_of, array_per_column, quoted
from panelwright.operators.merge import union_tables
from panelwright.operators.reshape import explode_labeled_arrays

Correlations = Mapping[tuple[str, str], float | None]

# Compare correlations to this many decimals so that ties don't depend on summation order.
_TIE_DECIMALS = 12

# Output column -> (aggregate function, outcome value to filter on).
_EXTREMES = {
    "min_active": ("min", 1),
    "max_active": ("max", 1),
    "min_inactive": ("min", 0),
    "max_inactive": ("max", 0),
}


class CollinearityResult(NamedTuple):
    """A variable's strongest correlation with an earlier variable, and whether it is kept."""

    variable: str
    position: int
    closest_earlier: str | None
    correlation: float | None
    kept: bool


def check_collinearity(
    variables: Sequence[str], correlations: Correlations, threshold: float
) -> list[CollinearityResult]:
    """Reject each variable whose absolute correlation with any earlier one exceeds ``threshold``.

    An earlier variable counts even if it was itself rejected. ``correlations`` is keyed by
    (later, earlier) and holds None for pairs with a constant variable.
    """
    results = []
    for position, name in enumerate(variables):
        candidates = [
            (earlier, correlations[name, earlier]) for earlier in variables[:position]
        ]
        most_correlated, correlation = max(
            (pair for pair in candidates if pair[1] is not None),
            key=lambda pair: round(abs(pair[1]), _TIE_DECIMALS),
            default=(None, None),
        )
        is_kept = correlation is None or abs(correlation) <= threshold
        results.append(
            CollinearityResult(
                name, position + 1, most_correlated, correlation, is_kept
            )
        )
    return results


def check_separation(
    df: DataFrame,
    variables: Sequence[str],
    outcome_col: str,
    also_by: str | None = None,
) -> DataFrame:
    """Compute each variable's range for outcomes 1 and 0, and whether they overlap (``kept``).

    A variable whose ranges don't overlap predicts the outcome perfectly, and a logit on it has no
    finite estimate. If ``also_by`` is set, each of its groups is checked too, and the overall rows
    have a null in that column.
    """
    group_cols = [also_by] if also_by else []
    y = quoted(outcome_col)
    extremes = df.groupBy(*group_cols).agg(
        *(
            array_per_column(
                f"{agg_func}(if({y} = {label}, {{0}}, null))", variables
            ).alias(name)
            for name, (agg_func, label) in _EXTREMES.items()
        )
    )
    if also_by:
        overall = extremes.agg(
            *(
                array_of(
                    f"{agg_func}({name}[{i}])" for i in range(len(variables))
                ).alias(name)
                for name, (agg_func, _) in _EXTREMES.items()
            )
        )
        extremes = union_tables([extremes, overall])
    ranges_overlap = (
        "coalesce(min_active <= max_inactive and min_inactive <= max_active, false)"
    )
    return explode_labeled_arrays(
        extremes, "variable", variables, list(_EXTREMES)
    ).select(*group_cols, "variable", *_EXTREMES, expr(ranges_overlap).alias("kept"))
