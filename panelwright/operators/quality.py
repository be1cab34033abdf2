"""Missing-value reports. Each scans its table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from panelwright.functions.expressions import array_of
from panelwright.functions.missing import (
    count_missing_per_row,
    missing_value_conditions,
)
from panelwright.functions.numbers import percent
from panelwright.operators.filters import drop_incomplete_rows
from panelwright.operators.ordering import add_running_totals
from panelwright.operators.reshape import strict_pivot, explode_labeled_arrays
from panelwright.runtime import materialize


def missing_count_aggregates(df: DataFrame, row_weight: int = 1) -> list[Column]:
    """Build the aggregates ``n_rows`` and ``n_missing``, an array with one count per column."""
    return [
        expr(f"count(*) * {row_weight} as n_rows"),
        array_of(
            f"count_if({condition}) * {row_weight}"
            for condition in missing_value_conditions(df)
        ).alias("n_missing"),
    ]


def _count_missing_per_group(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> DataFrame:
    return df.groupBy(*keys).agg(*missing_count_aggregates(df, row_weight))


def compute_coverage(
    df: DataFrame, keys: Sequence[str] = (), row_weight: int = 1
) -> DataFrame:
    """Compute each column's row count, missing count and non-missing fraction per non-null key.

    ``row_weight`` is the number of rows that each input row represents. It allows profiling a
    compacted table without expanding it.
    """
    counts = _count_missing_per_group(drop_incomplete_rows(df, keys), keys, row_weight)
    return explode_labeled_arrays(
        counts, "column_name", df.columns, ["n_missing"]
    ).select(
        *keys,
        "column_name",
        "n_rows",
        "n_missing",
        expr("try_divide(n_rows - n_missing, n_rows) as coverage"),
    )


def build_coverage_matrix(df: DataFrame, key: str) -> DataFrame:
    """Pivot coverage to a row per column and a column per value of ``key``, such as the quarter."""
    return strict_pivot(
        materialize(compute_coverage(df, [key])), ["column_name"], key, "coverage"
    )


def summarize_missing(df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Return one row per column, ranked by its number of missing values."""
    return rank_missing_counts(_count_missing_per_group(df, [], row_weight), df.columns)


def rank_missing_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the :func:`summarize_missing` report from pre-aggregated counts.

    ``counts`` holds the :func:`missing_count_aggregates` for any grouping of the rows.
    """
    # The unpartitioned window is safe: it has one row per column, regardless of table size.
    rank_window = Window.orderBy(desc("n_missing"), "column_name")
    return _sum_missing_counts(counts, [], columns).select(
        "column_name",
        col("n_missing").alias("missing_count"),
        col("n_rows").alias("total_rows"),
        percent("n_missing", "n_rows").alias("missing_pct"),
        row_number().over(rank_window).alias("missing_rank"),
    )


def summarize_missing_by_band(
    df: DataFrame, order_by: Sequence[str], n_bands: int
) -> DataFrame:
    """Count missing values per column in ``n_bands`` equal-sized bands of the sorted rows.

    Rows that tie on ``order_by`` are all assigned to the band of the first tied row.
    """
    running_counts = add_running_totals(
        _count_missing_per_group(df, order_by), [], order_by, ["n_rows"]
    )
    band = expr(f"int({n_bands} * (running_n_rows - n_rows) div total_n_rows) as band")
    return _sum_missing_counts(running_counts, [band], df.columns).select(
        "band", "column_name", "n_rows", "n_missing"
    )


def _sum_missing_counts(
    counts: DataFrame, keys: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Sum :func:`missing_count_aggregates` into one row per key and ``column_name``."""
    totals = counts.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        array_of(f"sum(n_missing[{i}])" for i in range(len(columns))).alias(
            "n_missing"
        ),
    )
    return explode_labeled_arrays(totals, "column_name", columns, ["n_missing"])


def compute_panel_shape(df: DataFrame, entity_col: str, period_col: str) -> DataFrame:
    """Summarize a panel's size, period range, entity count and missing data in one row.

    A table without the entity or period column is treated as if that column were all null.
    """
    projected = df.select(
        (
            col(entity_col) if entity_col in df.columns else lit(None).cast("string")
        ).alias("entity"),
        (
            col(period_col) if period_col in df.columns else lit(None).cast("string")
        ).alias("period"),
        count_missing_per_row(df).alias("n_missing"),
    )
    subtotals = projected.groupingSets(
        [["entity"], ["period"]], "entity", "period"
    ).agg(
        expr("grouping(period) = 0 as of_period"),
        expr("count(*) as n_rows"),
        expr("sum(n_missing) as n_missing"),
        expr("count_if(n_missing = 0) as n_complete"),
    )
    return _aggregate_shape(subtotals, len(df.columns))


def compute_panel_shape_from_counts(
    period_counts: DataFrame, entities: DataFrame, n_columns: int
) -> DataFrame:
    """Build the :func:`compute_panel_shape` summary from per-period counts and an entity column.

    ``period_counts`` holds ``period``, the :func:`missing_count_aggregates` and ``n_complete``,
    the number of rows with no missing values.
    """
    n_missing = "aggregate(n_missing, 0L, (total, n) -> total + n) as n_missing"
    counts = period_counts.selectExpr(
        "true as of_period", "period", "n_rows", n_missing, "n_complete"
    )
    distinct_entities = entities.toDF("entity").distinct()
    return _aggregate_shape(
        counts.unionByName(distinct_entities, allowMissingColumns=True), n_columns
    )


def _aggregate_shape(subtotals: DataFrame, n_columns: int) -> DataFrame:
    return subtotals.selectExpr(
        "coalesce(sum(n_rows) filter (where of_period), 0) as n_rows",
        f"{n_columns} as n_columns",
        "min(period) as first_period",
        "max(period) as last_period",
        "count(entity) as n_entities",
        "coalesce(sum(n_missing) filter (where of_period), 0) as n_missing_cells",
        "coalesce(sum(n_complete) filter (where of_period), 0) as n_complete_rows",
    )
