"""Jobs that build country-quarter panels from raw sources and merge them.

In every panel, non-numeric values are treated as 0 and rows with a null country or period are
dropped. For single-valued cells, duplicates are removed and conflicting values fail the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.registry import job
from panelwright.operators.merge import union_with_source_label
from panelwright.plans import discovery, indicators
from panelwright.plans.indicators import PANEL_KEYS, PANEL_SPECS, PanelSpec
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.tables import read_table, read_tables


def _save_panel(
    spec: PanelSpec, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    source_df = read_table(spark, data_dir, spec.source)
    return indicators.save_panel(
        spec, source_df, OutputWriter.of(spark, "panel", output_dir)
    )


def _load_panels(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return indicators.build_panels(read_tables(spark, data_dir, names))


@job
def credit_gap_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the credit-to-GDP ratio, trend and gap per country and quarter.

    The ``trend_actual`` column holds the gap. The analysis uses the trend, ``trend_hp_filter``.
    """
    return _save_panel(indicators.CREDIT_GAP, spark, data_dir, output_dir)


@job
def total_credit_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save break-adjusted credit at market value, as a percentage of GDP, by borrower and lender.

    Pivots five borrower sectors and two lender groups (all sectors and domestic banks) into ten
    columns.
    """
    return _save_panel(indicators.TOTAL_CREDIT, spark, data_dir, output_dir)


@job
def debt_service_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save debt service ratios for households, corporations and the total private sector.

    The ratio is the share of income spent on interest and principal payments.
    """
    return _save_panel(indicators.DEBT_SERVICE, spark, data_dir, output_dir)


@job
def residential_price_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the real residential property price index and its year-over-year change.

    Nominal series are excluded so that inflation is not mistaken for a housing boom.
    """
    return _save_panel(indicators.RESIDENTIAL_PRICES, spark, data_dir, output_dir)


@job
def commercial_price_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the mean of each country's quarterly commercial property price series.

    The available series vary widely by country, so the mean is unweighted across all areas,
    property types and compilers. Series priced in USD, AED or PHP are excluded.
    """
    return _save_panel(indicators.COMMERCIAL_PRICES, spark, data_dir, output_dir)


@job
def exchange_rate_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save quarterly means of the monthly nominal and real broad-basket exchange rates.

    Each quarter is averaged over its available months. Rows with a malformed month are quarantined.
    """
    return _save_panel(indicators.EXCHANGE_RATES, spark, data_dir, output_dir)


@job
def policy_rate_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the quarterly maximum of the monthly central bank policy rate.

    Months flagged as missing in the source are skipped, and rows with a malformed month are
    quarantined.
    """
    return _save_panel(indicators.POLICY_RATES, spark, data_dir, output_dir)


@job
def process_indicator_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all seven panels as CSV and return control totals for each value column.

    Counts and sums are computed from the saved files, so consumers can use them to verify a copy.
    """
    sources = read_tables(spark, data_dir, PANEL_SPECS)
    panels = indicators.save_panels(
        sources, OutputWriter.of(spark, "panels", output_dir), OutputWriter.csv
    )
    totals = {
        name: indicators.describe_panel(panel, PANEL_KEYS)
        for name, panel in panels.items()
    }
    return union_with_source_label("dataset", totals)


@job
def commercial_prices_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average commercial property prices by country, property type and quarter.

    Shows trends masked by the overall mean, such as office prices falling while retail prices rise.
    """
    source_df = read_table(spark, data_dir, "commercial_property_price")
    return indicators.aggregate_prices_by_property_type(source_df)


@job
def pivot_discovered_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the credit gap source pivoted on all discovered codes and return per-column totals.

    The standard panel has a fixed schema and would ignore newly published series. Codes without a
    label are used directly as column names.
    """
    source_df = read_table(spark, data_dir, "credit_gap")
    return discovery.save_all_credit_gap_codes(
        source_df, OutputWriter.of(spark, "pivot", output_dir)
    )


@job
def process_sources_with_new_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save credit, debt service, house price and exchange rate panels with all discovered codes.

    Returns their non-null cells. ``is_new`` flags cells that the fixed-schema panels omit.
    """
    sources = read_tables(spark, data_dir, discovery.SERIES_CODES)
    return discovery.save_panels_with_new_codes(
        sources, OutputWriter.of(spark, "codes", output_dir)
    )


@job
def merge_indicator_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the seven panels on country and quarter.

    Each value column is prefixed with its source name and is null where that source has no row.
    """
    return indicators.merge_indicators(_load_panels(spark, data_dir, PANEL_SPECS))


@job
def merge_indicator_panels_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the seven panels on country and quarter.

    Empty sources are skipped to avoid an empty result, and their columns are null.
    """
    return indicators.merge_indicators(
        _load_panels(spark, data_dir, PANEL_SPECS), "inner"
    )


@job
def merge_indicator_panels_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare left and right joins of the credit gap, debt service and policy rate panels.

    ``merge_mode`` is ``left`` or ``right``. The joins are chained, so in ``right`` mode a credit
    gap value is retained only if its join key also exists in the debt service panel.
    """
    names = ["credit_gap", "debt_service_ratio", "central_bank_policy_rate"]
    return indicators.compare_merges(
        _load_panels(spark, data_dir, names), ("left", "right")
    )
