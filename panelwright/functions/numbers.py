"""Numeric parsing and arithmetic with well-defined edge-case behavior."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide, when

from panelwright.functions.expressions import as_column

# Matches an ASCII decimal with optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_number(text: Column | str) -> Column:
    """Check whether a string is numeric. Returns null for null input.

    A plain cast is too permissive: it also accepts ``NaN``, ``1.5f`` and ``12d``.
    """
    return as_column(text).rlike(NUMBER_PATTERN)


def to_number(text: Column | str, fill: float | None = None) -> Column:
    """Parse a string as a double, using ``fill`` for null or non-numeric values."""
    text = as_column(text)
    number = when(is_number(text), text.cast("double"))
    return number if fill is None else number.otherwise(float(fill))


def truncate(value: Column | str) -> Column:
    """Truncate a value toward zero. The result stays a double to avoid integer overflow."""
    value = as_column(value)
    return value - value % 1


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round half to even by scaling the double, rounding to an integer and scaling back.

    ``bround`` uses the double's decimal representation instead, so its results differ near ties.
    """
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(100.0 * as_column(numerator), as_column(denominator))
