"""Build sparse and dense design matrices for export to other tools."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, grouping, lit

from panelwright.errors import EmptyInputError
from panelwright.functions.expressions import array_of, quoted
from panelwright.models.cells import numbered
from panelwright.models.pooled import DUMMY_PREFIX, INTERCEPT, term_names
from panelwright.operators.moments import (
    Scale,
    scale_aggregate,
    parse_scales,
    standardize,
)
from panelwright.operators.reshape import one_hot
from panelwright.runtime import create_small_dataframe


class DesignMatrix(NamedTuple):
    """Sparse ``rows``, each with the arrays ``term_nos`` and ``values``, and the ordered ``terms``.

    Each row has at most one nonzero dummy variable; the zero dummies are not stored.
    """

    rows: DataFrame
    terms: DataFrame

    def term_sums(self, outcomes: dict[str, str]) -> DataFrame:
        """Compute each term's sum of squares and its dot product with each outcome.

        ``outcomes`` maps output column names to SQL expressions.
        """
        exploded_df = self.rows.selectExpr(
            "*", "posexplode(term_nos) as (position, term_no)"
        )
        sums_df = exploded_df.groupBy("term_no").agg(
            expr("sum(values[position] * values[position]) as sum_squares"),
            *(
                expr(f"sum(values[position] * {y}) as {name}")
                for name, y in outcomes.items()
            ),
        )
        return sums_df.join(self.terms, "term_no").select(
            "term", "term_no", "sum_squares", *outcomes
        )


def design_matrix(
    df: DataFrame,
    regressors: Sequence[str],
    level: str,
    passthrough_cols: Sequence[str],
) -> DesignMatrix:
    """Build a sparse design matrix with an intercept, standardized regressors and level dummies.

    The input must have no missing values.
    """
    levels, scales = _compute_levels_and_scales(df, regressors, level)
    n_dense = 1 + len(regressors)
    n_stored = expr(f"{n_dense} + int(level_no > 0)")
    term_nos = array_of([*map(str, range(n_dense)), f"{n_dense - 1} + level_no"])
    values = array_of(
        ["1D", *(scales[name].z_score(name) for name in regressors), "1D"]
    )
    sparse_df = numbered(df, level, levels, "level_no").select(
        *passthrough_cols,
        F.slice(term_nos, 1, n_stored).alias("term_nos"),
        F.slice(values, 1, n_stored).alias("values"),
    )
    terms = enumerate(term_names(regressors, levels))
    return DesignMatrix(
        sparse_df,
        create_small_dataframe(df.sparkSession, terms, "term_no int, term string"),
    )


def build_dense_matrix(
    df: DataFrame,
    regressors: Sequence[str],
    level: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Build the dense equivalent of :func:`design_matrix`, with one column per term."""
    levels, scales = _compute_levels_and_scales(df, regressors, level)
    encoded_df = one_hot(standardize(df, scales), level, DUMMY_PREFIX, levels)
    columns = [
        *passthrough_cols,
        INTERCEPT,
        *regressors,
        *encoded_df.columns[len(df.columns) :],
    ]
    return encoded_df.withColumn(INTERCEPT, lit(1.0)).selectExpr(*map(quoted, columns))


def _compute_levels_and_scales(
    df: DataFrame, regressors: Sequence[str], level: str
) -> tuple[list[str], dict[str, Scale]]:
    rollup_df = df.rollup(level).agg(grouping(level), scale_aggregate(regressors))
    rollup_rows = rollup_df.collect()
    levels = sorted(
        value for value, is_grand_total, _ in rollup_rows if not is_grand_total
    )
    if not levels:
        raise EmptyInputError("no row is left for the design matrix")
    [overall_scales] = [
        scales for _, is_grand_total, scales in rollup_rows if is_grand_total
    ]
    return levels, parse_scales(regressors, overall_scales)
