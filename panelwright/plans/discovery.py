"""Panels pivoted dynamically on series code, so that newly published series are not dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count

from panelwright.functions.expressions import array_of, array_per_column
from panelwright.functions.labels import decode
from panelwright.operators.merge import union_with_source_label
from panelwright.operators.reshape import (
    column_names,
    collect_distinct_levels,
    deduplicate_cells,
    explode_labeled_arrays,
    pivot_cells,
)
from panelwright.plans import codes
from panelwright.plans.indicators import (
    CREDIT_GAP,
    PANEL_KEYS,
    TOTAL_CREDIT,
    PANEL_SPECS,
)
from panelwright.runtime import map_tables_concurrently, materialize, settings
from panelwright.sources.outputs import OutputWriter

# For each source, the pivot column and the labels of its known codes.
SERIES_CODES = {
    "total_credit": ("tc_borrowers", codes.BORROWERS),
    "debt_service_ratio": ("dsr_borrowers", codes.DEBT_SERVICE_BORROWERS),
    "residential_property_price": ("unit_measure", codes.HOUSE_PRICE_UNITS),
    "effective_exchange_rate": ("eer_type", codes.PRICE_BASES),
}

# The Parquet reader allocates a batch of rows per column, so wide tables need a smaller batch size.
_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
_CELLS_PER_BATCH = 2**20


def save_all_credit_gap_codes(source: DataFrame, outputs: OutputWriter) -> DataFrame:
    """Save the source with one column per distinct series code and return per-column statistics."""
    keys = ["borrowers_cty", "time_period"]
    rows = _with_series_label(
        CREDIT_GAP.observations(source), decode("cg_dtype", codes.CREDIT_GAP_SERIES)
    )
    cells = deduplicate_cells(rows, keys, "series", "value")
    labels = collect_distinct_levels(rows, "series")
    saved = _save_wide(cells, keys, labels, outputs, "credit_gap_all_codes")
    column_stats = saved.groupBy("column_name", "column_no").agg(
        count("*").alias("n_rows"),
        count("obs_value").alias("n_filled"),
        F.sum("obs_value").alias("value_sum"),
    )
    spark = source.sparkSession
    max_batch_size = 1 + _CELLS_PER_BATCH // (len(keys) + len(labels))
    with settings(
        spark,
        {_BATCH_SIZE_KEY: min(max_batch_size, int(spark.conf.get(_BATCH_SIZE_KEY)))},
    ):
        return materialize(column_stats)


def save_panels_with_new_codes(
    sources: Mapping[str, DataFrame], outputs: OutputWriter
) -> DataFrame:
    """Save each source's panel with all its series codes, plus a report of the new columns.

    Returns the non-null cells. ``is_new`` flags those outside the source's fixed panel schema.
    """

    def save_source_panel(name: str, source: DataFrame) -> DataFrame:
        spec = PANEL_SPECS[name]
        label = decode(*SERIES_CODES[name])
        if spec is TOTAL_CREDIT:
            label = concat(label, decode("tc_lenders", codes.LENDER_COLUMN_SUFFIXES))
        rows = _with_series_label(spec.observations(source), label)
        cells = deduplicate_cells(rows, [*PANEL_KEYS, "time_period"], "series", "value")
        if spec.monthly:
            outputs.parquet(f"rejected/{name}", spec.malformed(source))
            cells = cells.groupBy(*PANEL_KEYS, "series").agg(
                avg("value").alias("value")
            )
        labels = collect_distinct_levels(rows, "series")
        saved = _save_wide(cells, PANEL_KEYS, labels, outputs, f"panels/{name}")
        is_new = (~col("column_name").isin(*spec.measures)).alias("is_new")
        non_null_cells = saved.where("obs_value is not null")
        return non_null_cells.select(*PANEL_KEYS, "column_name", "obs_value", is_new)

    for name, source in sources.items():
        PANEL_SPECS[name].check(source)
    cells = union_with_source_label(
        "dataset", map_tables_concurrently(save_source_panel, sources)
    )
    grouped_new_cells = cells.where("is_new").groupBy("dataset", "column_name")
    outputs.csv("new_columns", grouped_new_cells.agg(count("*").alias("n_values")))
    return cells


def _with_series_label(df: DataFrame, label: Column) -> DataFrame:
    return df.withColumn("series", label).where("series is not null")


def _save_wide(
    cells: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    outputs: OutputWriter,
    name: str,
) -> DataFrame:
    """Pivot to one column per label, save, and return the saved table in long format."""
    columns_by_label = column_names(labels, keys)
    saved = outputs.parquet(
        name, pivot_cells(cells, keys, "series", "value", columns_by_label)
    )
    arrays_df = saved.select(
        *keys,
        array_of(map(str, range(1, len(labels) + 1)))
        .cast("array<int>")
        .alias("column_no"),
        array_per_column("{0}", columns_by_label.values())
        .cast("array<double>")
        .alias("obs_value"),
    )
    return explode_labeled_arrays(
        arrays_df, "column_name", labels, ["column_no", "obs_value"]
    )
