"""Column checks and projections that only need the schema and never trigger a Spark job."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructType

from panelwright.errors import SchemaError
from panelwright.functions.expressions import as_column, quoted
from panelwright.functions.missing import floating_columns
from panelwright.functions.numbers import to_number

log = logging.getLogger(__name__)


def find_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` present in ``df``, in the order given."""
    return [name for name in columns if name in df.columns]


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` missing from ``df``, in the order given."""
    return [name for name in columns if name not in df.columns]


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``SchemaError`` if any required columns are missing, listing all of them."""
    if missing := find_missing_columns(df, columns):
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns that exist, in the order given, and log a warning for missing ones."""
    if missing := find_missing_columns(df, columns):
        log.warning("the input lacks these columns: %s", ", ".join(missing))
    return df.selectExpr(*map(quoted, find_existing_columns(df, columns)))


def rename_existing(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns that exist, all at once. Raise ``SchemaError`` on duplicate names."""
    new_names = [mapping.get(name, name) for name in df.columns]
    if duplicates := [name for name, n in Counter(new_names).items() if n > 1]:
        raise SchemaError(
            f"renaming gives these column names twice: {', '.join(duplicates)}"
        )
    return df if new_names == df.columns else df.toDF(*new_names)


def strip_suffixes(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Remove at most one of ``suffixes`` from each column name."""
    mapping = {
        name: name.removesuffix(suffix)
        for name in df.columns
        for suffix in suffixes
        if name.endswith(suffix)
    }
    return rename_existing(df, mapping)


def affix_value_columns(
    df: DataFrame, keys: Collection[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Add a prefix or suffix to non-key columns to avoid name collisions when joining panels."""
    mapping = {
        name: f"{prefix}{name}{suffix}" for name in df.columns if name not in keys
    }
    return rename_existing(df, mapping)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``; values that cannot be cast become null.

    Missing columns are not added, so later validation can report them. Extra columns pass through.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {}
    for field in schema:
        source_type = source_types.get(field.name, field.dataType)
        if source_type != field.dataType:
            needs_parsing = isinstance(source_type, StringType) and isinstance(
                field.dataType, NumericType
            )
            value = to_number(field.name) if needs_parsing else as_column(field.name)
            casts[field.name] = value.try_cast(field.dataType)
    return df.withColumns(casts) if casts else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark aggregates skip null but not NaN."""
    float_columns = set(floating_columns(df))
    return df.selectExpr(
        *(
            (
                "if(isnan({0}), null, {0}) as {0}" if name in float_columns else "{0}"
            ).format(quoted(name))
            for name in df.columns
        )
    )


def fill_nulls_with_zero(df: DataFrame) -> DataFrame:
    """Replace nulls with 0 in numeric columns and ``'0'`` in string columns."""
    return df.na.fill(0).na.fill("0")
