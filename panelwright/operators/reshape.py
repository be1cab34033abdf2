"""Pivot and unpivot between long and wide formats.

Unpivoting multiplies the row count, so these operators aggregate first and explode last. This
shuffles one row per key instead of one per key and column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from panelwright.functions.expressions import (
    array_of,
    literal,
    array_per_column,
    quoted,
)


def collect_distinct_levels(df: DataFrame, column: str) -> list:
    """Collect a column's sorted distinct non-null values, for pivot columns or model terms."""
    values = df.select(quoted(column)).where(f"isnotnull({quoted(column)})").distinct()
    return sorted(row[0] for row in values.collect())


def unique_value_sql(
    value_col: str, filters: Mapping[str, str | int], keys: Sequence[str]
) -> str:
    """Build a SQL aggregate for the unique value of the rows matching ``filters``; null if none.

    Duplicate rows count once. Conflicting values fail the job with a message that lists the
    filters and the values of ``keys``, which must be grouping columns.
    """
    condition = " and ".join(
        f"{quoted(name)} = {literal(code)}" for name, code in filters.items()
    )
    value_sql = f"if({condition}, {quoted(value_col)}, null)"
    filter_label = ", ".join(f"{name}={code}" for name, code in filters.items())
    return _conflict_check_sql(value_sql, literal(filter_label), keys)


def deduplicate_cells(
    df: DataFrame, keys: Sequence[str], code_col: str, value_col: str
) -> DataFrame:
    """Deduplicate to one row per key and code. Conflicting values fail the job."""
    unique_value = _conflict_check_sql(
        quoted(value_col), f"{literal(f'{code_col}=')} || {quoted(code_col)}", keys
    )
    return df.groupBy(*keys, code_col).agg(expr(unique_value).alias(value_col))


def _conflict_check_sql(value_sql: str, label_sql: str, keys: Sequence[str]) -> str:
    key_args = "".join(f", string({quoted(key)})" for key in keys)
    message = f"concat_ws(' ', 'two different values for', {label_sql}, 'at'{key_args})"
    return f"if(min({value_sql}) <> max({value_sql}), raise_error({message}), max({value_sql}))"


def pivot_cells(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    names: Mapping[str, str],
) -> DataFrame:
    """Pivot one row per key and code into one row per key, with a column per code in ``names``.

    Each key's values are collected into one map, so the aggregation is as cheap for thousands of
    codes as for a few.
    """
    entry = when(col(code_col).isNotNull(), struct(code_col, value_col))
    aggregated = df.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("_cells")
    )
    columns = (
        f"_cells[{literal(level)}] as {quoted(name)}" for level, name in names.items()
    )
    return aggregated.selectExpr(*map(quoted, keys), *columns)


def strict_pivot(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per code. Conflicting values fail the job.

    ``names`` maps the selected codes to output column names. Values for other codes are ignored,
    but their keys are kept. If ``names`` is omitted, an extra pass collects the distinct codes.
    """
    if names is None:
        names = column_names(collect_distinct_levels(df, code_col), keys)
    masked_codes = df.withColumn(
        code_col, when(col(code_col).isin(list(names)), col(code_col))
    )
    masked_values = masked_codes.withColumn(
        value_col, when(col(code_col).isNotNull(), col(value_col))
    )
    return pivot_cells(
        deduplicate_cells(masked_values, keys, code_col, value_col),
        keys,
        code_col,
        value_col,
        names,
    )


def column_names(codes: Iterable[str], reserved: Iterable[str]) -> dict[str, str]:
    """Map each code to a unique column name, appending underscores to resolve collisions.

    Spark column names are case-insensitive, and a code can also collide with a key column.
    """
    used_names = {"", *(name.lower() for name in reserved)}
    names = {}
    for code in codes:
        name = str(code)
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[code] = name
    return names


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and column, keeping nulls. Requires no shuffle."""
    return df.unpivot(
        list(id_cols), [quoted(name) for name in columns], label_col, value_col
    )


def explode_labeled_arrays(
    df: DataFrame, label_col: str, labels: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Explode to one row per input row and label. Each array must hold one element per label."""
    label_array = array_of(map(literal, labels)).cast("array<string>")
    exploded = df.select("*", posexplode(label_array).alias("_position", label_col))
    return exploded.withColumns(
        {name: expr(f"{quoted(name)}[_position]") for name in array_cols}
    ).drop("_position")


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Compute ``measures``, such as ``{"highest": "max({0})"}``, in one row per key and column."""
    wide = df.groupBy(*keys).agg(
        *(
            array_per_column(template, columns).alias(name)
            for name, template in measures.items()
        )
    )
    return explode_labeled_arrays(wide, label_col, columns, list(measures)).select(
        *keys, label_col, *measures
    )


def one_hot(
    df: DataFrame, column: str, prefix: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """One-hot encode a column, adding a 0/1 column for each sorted level except the first."""
    levels = collect_distinct_levels(df, column) if levels is None else levels
    names = column_names(
        (f"{prefix}{level}" for level in levels[1:]), df.columns
    ).values()
    dummies = (
        expr(f"int({quoted(column)} <=> {literal(level)})") for level in levels[1:]
    )
    return df.withColumns(dict(zip(names, dummies, strict=True)))
