"""Helpers for applying an expression to many columns.

Wide tables need the same aggregate dozens of times. Building the expressions as a SQL string
takes one JVM call instead of several per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format ``value`` as a SQL literal that round-trips exactly."""
    if isinstance(value, str):
        # Escape the brace to prevent Spark's ${...} variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return "null" if value is None else str(value)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return expr(quoted(column)) if isinstance(column, str) else column


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(expressions)})")


def array_per_column(template: str, columns: Iterable[str]) -> Column:
    """Apply ``template`` to each column and return the results as an array.

    Example: ``array_per_column("max({0})", tools)``.
    """
    return array_of(template.format(quoted(name)) for name in columns)


def sum_of(expressions: Iterable[str]) -> Column:
    """Return the row-wise sum of SQL expressions as a bigint, or 0 if there are none."""
    return expr(
        " + ".join(["0L", *(f"bigint({expression})" for expression in expressions)])
    )
