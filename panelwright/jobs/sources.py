"""Jobs that inspect, decode and export the seven raw statistical sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.registry import job
from panelwright.plans import observations
from panelwright.plans.raw_files import save_raw_tables
from panelwright.plans.scope import check_scope, within_scope
from panelwright.runtime import coalesce_large_scan, map_tables_concurrently
from panelwright.sources.catalog import CatalogEntry, load_catalog
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.schemas import SOURCES
from panelwright.sources.tables import read_table, read_tables


@job
def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source has the required columns and contains numeric values.

    An invalid source does not fail the job. It is reported with ``is_valid`` set to false, along
    with diagnostic counts.
    """
    return observations.validation_report(read_tables(spark, data_dir, SOURCES))


@job
def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each source, ordered by country, period and value.

    DataFrames have no inherent row order, so rows are sorted by their raw strings, nulls last.
    """
    return observations.preview(read_tables(spark, data_dir, SOURCES))


@job
def value_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that panels coerce to 0, by source and country, and report the bias.

    ``mean_numeric`` excludes these values and ``mean_filled`` treats them as 0. A large difference
    indicates that the country's panel values are unreliable.
    """
    return observations.coercion_report(read_tables(spark, data_dir, SOURCES))


@job
def repeated_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations; ``n_values`` above 1 indicates conflicting values.

    Use this to list all conflicts when a panel build fails on two values for one cell. Values are
    compared as strings.
    """
    return observations.repeats_report(read_tables(spark, data_dir, SOURCES))


@job
def approx_source_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct countries, series and country-periods per source in a single pass.

    The estimates are accurate to a few percent, which is enough for sizing shuffles. Rows with a
    null country or period are excluded.
    """
    sources = read_tables(spark, data_dir, SOURCES)
    return observations.cardinality_report(
        map_tables_concurrently(lambda _, df: coalesce_large_scan(df), sources)
    )


@job
def stack_source_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sources as one long-format table with numeric values, partitioned by dataset.

    No rows are dropped. Code columns are concatenated into a dot-separated ``series_key``, and
    non-numeric values become null.
    """
    sources = read_tables(spark, data_dir, SOURCES)
    return observations.save_stacked(
        sources, OutputWriter.of(spark, "stack", output_dir)
    )


@job
def decode_total_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map total credit codes to labels, leaving unmapped codes unchanged.

    No rows are dropped. Non-numeric values are coerced to 0, as in the panels.
    """
    decoded_df = observations.decoded(
        "total_credit", read_table(spark, data_dir, "total_credit")
    )
    return decoded_df.withColumnRenamed("time_period", "year_quarter")


@job
def decode_commercial_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the covered area and property type codes of commercial property prices to labels.

    All rows are retained, regardless of frequency or unit. Non-numeric values are coerced to 0.
    """
    table_name = "commercial_property_price"
    return observations.decoded(table_name, read_table(spark, data_dir, table_name))


@job
def export_credit_trend_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every country's credit-to-GDP trend as CSV.

    The extract is for external tools, so duplicates are retained and unparseable values left empty.
    """
    source_df = read_table(spark, data_dir, "credit_gap")
    series_df = observations.extract_series("credit_gap", source_df, cg_dtype="B")
    return OutputWriter.of(spark, "export", output_dir).csv("credit_trend", series_df)


@job
def export_non_financial_credit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export total credit to the non-financial sector, in percent of GDP, as CSV.

    All lenders, valuations and adjustments are included, so a quarter can occur several times.
    """
    source_df = read_table(spark, data_dir, "total_credit")
    series_df = observations.extract_series(
        "total_credit", source_df, unit_type="770", tc_borrowers="C"
    )
    return OutputWriter.of(spark, "export", output_dir).csv(
        "non_financial_credit", series_df
    )


@job
def apply_country_scope(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write commercial property prices for in-scope countries, enriched with country attributes.

    The data is heavily skewed towards one country, so the join avoids shuffling by country. The
    job fails if the scope is empty.
    """
    table_names = ["commercial_property_price", "country_scope"]
    prices_df, scope_df = read_tables(spark, data_dir, table_names).values()
    check_scope(scope_df)
    observations_df = prices_df.selectExpr(
        "ref_area as country_code",
        "freq",
        "covered_area",
        "re_type",
        "compiling_org",
        "unit_measure",
        "time_period",
        "obs_value",
    )
    writer = OutputWriter.of(spark, "scope", output_dir)
    return writer.parquet(
        "scoped_observations", within_scope(observations_df, scope_df)
    )


@job
def load_source_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    more_entries: Sequence[CatalogEntry] = (),
) -> DataFrame:
    """Write the sources as CSV, reload them through the catalog, and report counts per country.

    ``more_entries`` are also loaded, with relative paths resolved against the output directory.
    """
    writer = OutputWriter.of(spark, "catalog", output_dir)
    entries = save_raw_tables(read_tables(spark, data_dir, SOURCES), writer)
    catalog = load_catalog(spark, writer.folder, [*entries, *more_entries])
    return observations.text_volume_report(catalog.tables)
