"""Month and quarter key expressions. Invalid dates yield null or ``Q?`` instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    concat_ws,
    get,
    last_day,
    lit,
    lpad,
    make_date,
    regexp_replace,
    substring,
    when,
)

from panelwright.functions.expressions import array_of, as_column, literal

MONTH_KEY_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"
QUARTER_KEY_FORM = r"([0-9]{4})-?Q([1-4])"

UNKNOWN_QUARTER = "Q?"
_QUARTER_OF_MONTH = [
    UNKNOWN_QUARTER,
    *(f"Q{(month + 2) // 3}" for month in range(1, 13)),
]


def is_valid_month(year: Column | str, month: Column | str) -> Column:
    """Check that the year has four digits and the month is 1 to 12. Returns false for nulls."""
    year, month = as_column(year), as_column(month)
    return (
        year.isNotNull()
        & month.isNotNull()
        & year.between(1000, 9999)
        & month.between(1, 12)
    )


def quarter_label(month: Column | str) -> Column:
    """Return ``Q1`` to ``Q4`` for a month, or ``Q?`` if it is null or outside 1 to 12.

    Fractional months are truncated.
    """
    labels = array_of(map(literal, _QUARTER_OF_MONTH))
    return coalesce(get(labels, as_column(month).try_cast("int")), lit(UNKNOWN_QUARTER))


def quarter_key(
    year: Column | str, month: Column | str, separator: str = "-"
) -> Column:
    """Build a quarter key such as ``2005-Q3``, or ``2005Q3`` with an empty separator."""
    year = as_column(year).try_cast("int").cast("string")
    return concat(year, lit(separator), quarter_label(month))


def month_key(year: Column | str, month: Column | str) -> Column:
    """Build a month key such as ``2005-07``. Returns null for an invalid year or month."""
    padded_month = lpad(as_column(month).cast("int").cast("string"), 2, "0")
    key = concat_ws("-", as_column(year).cast("int"), padded_month)
    return when(is_valid_month(year, month), key)


def quarter_end(year: Column | str, month: Column | str) -> Column:
    """Return the last day of the month's quarter, or null for an invalid year or month."""
    last_month_start = make_date(
        as_column(year), ceil(as_column(month) / 3) * 3, lit(1)
    )
    return when(is_valid_month(year, month), last_day(last_month_start))


def is_month_key(text: Column | str) -> Column:
    """Check that a string is exactly ``YYYY-MM`` with month 01 to 12. Returns false for null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(MONTH_KEY_PATTERN)


def month_from_key(key: Column | str) -> Column:
    """Extract the month number from a ``YYYY-MM`` key."""
    return substring(as_column(key), 6, 2).try_cast("int")


def month_key_to_quarter(key: Column | str) -> Column:
    """Convert a month key to a quarter key, e.g. ``2005-07`` to ``2005-Q3``.

    Validate the key with :func:`is_month_key` first.
    """
    key = as_column(key)
    return concat_ws("-", substring(key, 1, 4), quarter_label(month_from_key(key)))


def normalize_quarter(text: Column | str) -> Column:
    """Normalize ``YYYYQn`` or ``YYYY-Qn`` to ``YYYY-Qn``. Returns null for any other string."""
    text = as_column(text)
    anchored_pattern = rf"\A{QUARTER_KEY_FORM}\z"
    return when(
        text.rlike(anchored_pattern), regexp_replace(text, anchored_pattern, "$1-Q$2")
    )
