"""Expressions that format codes and numbers as human-readable labels."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, try_element_at, when

from panelwright.functions.expressions import as_column, literal, quoted


def lookup_label(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Return the label for a code, or null if the code is unmapped."""
    map_entries = ", ".join(
        f"{literal(key)}, {literal(label)}" for key, label in labels.items()
    )
    return try_element_at(
        expr(f"cast(map({map_entries}) as map<string, string>)"), as_column(code)
    )


def decode(code: Column | str, labels: Mapping[str, str]) -> Column:
    """Map a code to its label. Unmapped codes pass through so that new codes are not lost."""
    code = as_column(code)
    return coalesce(lookup_label(code, labels), code)


def series_key(code_columns: Sequence[str]) -> Column:
    """Concatenate the code columns into a dot-separated key. Nulls become empty segments."""
    code_exprs = ", ".join(f"coalesce({quoted(name)}, '')" for name in code_columns)
    return expr(f"concat_ws('.', {code_exprs})")


def display_name(column: Column | str, names: Sequence[str]) -> Column:
    """Map each of ``names`` to an axis title, e.g. ``house_prices`` to ``House Prices``."""
    return decode(
        column, {name: string.capwords(name, "_").replace("_", " ") for name in names}
    )


def stars(p_value: Column | str) -> Column:
    """Return significance stars at the 1%, 5% and 10% levels, or null for a null p-value."""
    p_value = as_column(p_value)
    return (
        when(p_value < 0.01, "***")
        .when(p_value < 0.05, "**")
        .when(p_value < 0.1, "*")
        .when(p_value.isNotNull(), "")
    )
