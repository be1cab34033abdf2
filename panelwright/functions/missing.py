"""Missing-value checks. Null and floating-point NaN are missing; 0 and empty strings are not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from panelwright.functions.expressions import quoted, sum_of


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can contain NaN."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def missing_value_conditions(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[str]:
    """Return one SQL predicate per column (all by default) that matches missing values."""
    float_columns = set(floating_columns(df))
    return [
        (
            "(isnull({0}) or isnan({0}))" if name in float_columns else "isnull({0})"
        ).format(quoted(name))
        for name in (df.columns if columns is None else columns)
    ]


def count_missing_per_row(
    df: DataFrame, columns: Sequence[str] | None = None
) -> Column:
    """Count the missing values in each row across ``columns`` (all by default)."""
    return sum_of(missing_value_conditions(df, columns))
