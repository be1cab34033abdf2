"""Means, standard deviations and correlations. Missing values must be null, not NaN."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, expr, inline, posexplode

from panelwright.functions.expressions import (
    array_of,
    literal,
    array_per_column,
    quoted,
)
from panelwright.runtime import create_small_dataframe

# A variance below this fraction of the mean square is rounding error in a constant column.
_ROUNDING_TOLERANCE = 1e-13

_PAIR_SUMS = {
    "n": "n",
    "x": "sums[i]",
    "y": "sums[j]",
    "xx": "squares[i]",
    "yy": "squares[j]",
    "xy": "xy",
}


class Scale(NamedTuple):
    """The mean and population standard deviation of a column."""

    mean: float
    deviation: float

    def z_score(self, column: str) -> str:
        """Return SQL for the standardized column. A constant column is only centered."""
        return f"({quoted(column)} - {literal(self.mean)}) / {literal(self.deviation or 1.0)}"


def scale_aggregate(columns: Sequence[str]) -> Column:
    """Build the aggregate that :func:`parse_scales` reads, for use in a larger aggregation."""
    is_constant = "min({0}) = max({0})"
    mean = f"coalesce(if({is_constant}, min({{0}}), avg({{0}})), 0D)"
    stddev = f"coalesce(if({is_constant}, 0D, stddev_pop({{0}})), 0D)"
    return array_per_column(f"struct({mean}, {stddev})", columns)


def parse_scales(columns: Sequence[str], stats: Sequence[Row]) -> dict[str, Scale]:
    """Parse the collected result of :func:`scale_aggregate` into scales by column name."""
    return {name: Scale(*pair) for name, pair in zip(columns, stats, strict=True)}


def compute_column_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's scale over its own non-null values, in one pass."""
    return parse_scales(columns, df.agg(scale_aggregate(columns)).first()[0])


def standardize(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each column in ``scales`` by its z-score."""
    return df.withColumns(
        {name: expr(scale.z_score(name)) for name, scale in scales.items()}
    )


def find_outliers(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return one row per value whose absolute z-score exceeds ``threshold``."""
    z_scores = {
        name: scale.z_score(name)
        for name, scale in compute_column_scales(df, columns).items()
    }
    limit = literal(float(threshold))
    scored_values = array_of(
        f"struct({literal(name)} as variable, {quoted(name)} as value, {z_score} as z_score)"
        for name, z_score in z_scores.items()
    )
    outlier_rows = df.where(
        " or ".join(f"abs({z}) > {limit}" for z in z_scores.values())
    )
    return outlier_rows.select(*id_cols, inline(scored_values)).where(
        f"abs(z_score) > {limit}"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every column (``later``) with each ``earlier`` one.

    Uses pairwise-complete rows; the correlation is null if either column is constant over them.
    Rows are pre-aggregated by null pattern, and each pair then sums the patterns in which both of
    its columns are non-null.
    """
    center = _find_centering_point(df, columns)
    shifted = [
        f"({quoted(name)} - {literal(float(center[name] or 0))})" for name in columns
    ]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i)]
    pattern_sums = df.groupBy(
        *(expr(f"isnull({quoted(name)})") for name in columns)
    ).agg(
        count("*").alias("n"),
        array_of(f"sum({x})" for x in shifted).alias("sums"),
        array_of(f"sum({x} * {x})" for x in shifted).alias("squares"),
        array_of(f"sum({shifted[i]} * {shifted[j]})" for i, j in pairs).alias(
            "products"
        ),
    )
    # A zero-count placeholder ensures one output row per pair even if the input is empty.
    placeholder = create_small_dataframe(df.sparkSession, [(0,)], "n bigint")
    pair_indices = array_of(f"array({i}, {j})" for i, j in pairs).cast(
        "array<array<int>>"
    )
    pair_sums = (
        pattern_sums.unionByName(placeholder, allowMissingColumns=True)
        .select("*", posexplode(pair_indices).alias("no", "at"))
        .selectExpr("*", "at[0] as i", "at[1] as j", "double(products[no]) as xy")
        .groupBy("i", "j")
        .agg(
            *(
                expr(
                    f"coalesce(sum({value}) filter (where xy is not null), 0) as {name}"
                )
                for name, value in _PAIR_SUMS.items()
            )
        )
    )
    names = f"array({', '.join(map(literal, columns))})"
    scaled_var_x = "(n * xx - x * x)"
    scaled_var_y = "(n * yy - y * y)"
    has_variance = f"{scaled_var_x} > {_ROUNDING_TOLERANCE} * n * xx and {scaled_var_y} > {_ROUNDING_TOLERANCE} * n * yy"
    pearson_r = f"(n * xy - x * y) / (sqrt{scaled_var_x} * sqrt{scaled_var_y})"
    return pair_sums.selectExpr(
        f"{names}[i] as later",
        f"{names}[j] as earlier",
        "n as n_pairs",
        f"if({has_variance}, greatest(-1D, least(1D, {pearson_r})), null) as correlation",
    )


def _find_centering_point(df: DataFrame, columns: Sequence[str]) -> Row:
    """Return the first complete row, or the column means if there is none.

    Centering on it keeps sums of products from losing precision when the means are large.
    """
    values = df.selectExpr(*map(quoted, columns))
    means = values.selectExpr(
        *("avg({0}) as {0}".format(quoted(name)) for name in columns)
    )
    return values.dropna().first() or means.first()
