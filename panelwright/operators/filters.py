"""Row filters for panels."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame

from panelwright.errors import ConfigError
from panelwright.functions.expressions import as_column
from panelwright.functions.missing import (
    count_missing_per_row,
    missing_value_conditions,
)
from panelwright.functions.periods import QUARTER_KEY_FORM, normalize_quarter

Comparison = Literal["text", "calendar"]


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.where(
        " and ".join(
            f"not {condition}" for condition in missing_value_conditions(df, columns)
        )
        or "true"
    )


def within_missing_ratio(df: DataFrame, max_ratio: float) -> Column:
    """Return a predicate for rows missing at most ``max_ratio`` of their columns, keys included."""
    return count_missing_per_row(df) / len(df.columns) <= max_ratio


def in_period_range(
    period: Column | str,
    start: str | None,
    end: str | None,
    comparison: Comparison = "calendar",
) -> Column:
    """Return a non-null predicate for periods within the optional, inclusive bounds.

    ``calendar`` parses ``1990Q1`` and ``1990-Q1`` as the same quarter and rejects other formats.
    ``text`` compares by code point, which is correct only if periods and bounds share a format:
    ``1990-Q4`` sorts before ``1990Q1``.
    """
    period = as_column(period)
    if comparison == "calendar":
        period = normalize_quarter(period)
        start = _normalize_period_bound(start)
        end = _normalize_period_bound(end)
    elif comparison != "text":
        raise ConfigError(
            f"periods are compared as 'text' or by 'calendar', not {comparison!r}"
        )
    in_range = period.isNotNull()
    if start:
        in_range &= period >= start
    if end:
        in_range &= period <= end
    return in_range


def _normalize_period_bound(bound: str | None) -> str | None:
    if not bound:
        return None
    if match := re.fullmatch(QUARTER_KEY_FORM, bound):
        return match.expand(r"\1-Q\2")
    raise ConfigError(f"{bound!r} is not a quarter such as 1990-Q1 or 1990Q1")
