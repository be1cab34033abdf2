"""Jobs that profile the analysis panel and prepare it for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.config import DEFAULT_ANALYSIS, AnalysisConfig
from panelwright.jobs.registry import job
from panelwright.models.design_matrix import (
    DesignMatrix,
    build_dense_matrix,
    design_matrix,
)
from panelwright.operators import quality
from panelwright.operators.columns import nan_to_null
from panelwright.operators.moments import correlations, find_outliers
from panelwright.operators.screening import check_collinearity, check_separation
from panelwright.plans import sample
from panelwright.plans.analysis import with_outcomes
from panelwright.plans.sample import BINARY, COUNTRY, INTENSITY, PERIOD, TOOL
from panelwright.runtime import create_small_dataframe
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.tables import read_table

MISSINGNESS_BANDS = 200

_MATRIX_LABELS = (COUNTRY, PERIOD, TOOL, "y_binary", "y_count")


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analysis_panel")


@job
def prepare_analysis_sample(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Select the analysis variables and apply the period, country and missing-value filters.

    Thresholds come from ``config``. Reports missing variables and the number of dropped rows, and
    fails if no rows remain.
    """
    return sample.prepare_sample(_read_panel(spark, data_dir), config)


@job
def analysis_sample_with_text_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the sample by string comparison with 1990Q1 and 2023Q4, which drops all of 1990.

    Intended for comparison with results produced that way; see ``period_range_comparison``.
    """
    config = AnalysisConfig(
        first_period="1990Q1", last_period="2023Q4", period_comparison="text"
    )
    return sample.prepare_sample(_read_panel(spark, data_dir), config)


@job
def sample_filter_funnel(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Count the rows remaining per country after each sample filter.

    Use this to diagnose why a country is missing from the sample before relaxing a threshold.
    """
    return sample.compute_filter_funnel(
        sample.select_variables(_read_panel(spark, data_dir), config), config
    )


@job
def period_range_comparison(
    spark: SparkSession, data_dir: str, first: str = "1990Q1", last: str = "2023Q4"
) -> DataFrame:
    """Report which periods are dropped when unhyphenated bounds are compared as strings.

    ``1990-Q4`` sorts before ``1990Q1``, so such a lower bound silently excludes that entire year.
    """
    return sample.compare_period_bounds(_read_panel(spark, data_dir), first, last)


@job
def panel_summary(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Summarize the panel in one row: shape, periods, countries, missing data and variables.

    Intended as an initial check on new data. Warns if outcomes or indicators are missing.
    """
    return sample.summarize_panel(_read_panel(spark, data_dir), config)


@job
def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the panel's columns by missing value count.

    The models require complete cases, so the top-ranked columns limit the sample size.
    """
    return quality.summarize_missing(_read_panel(spark, data_dir))


@job
def coverage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of non-missing values per column and quarter.

    Rows with a null period are excluded. Null and NaN count as missing; 0 and empty strings do not.
    """
    return quality.compute_coverage(_read_panel(spark, data_dir), [PERIOD]).drop(
        "n_missing"
    )


@job
def coverage_matrix_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot coverage by quarter to show each variable's available date range.

    The result has one column for each quarter present in the panel.
    """
    return quality.build_coverage_matrix(_read_panel(spark, data_dir), PERIOD)


@job
def coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of non-missing values per column and country.

    A country with zero coverage for any indicator is excluded from the models entirely.
    """
    return quality.compute_coverage(_read_panel(spark, data_dir), [COUNTRY]).drop(
        "n_missing"
    )


@job
def missingness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in 200 bands of sorted rows for a compact heat map.

    Rows are sorted by country and period, so country-wide gaps appear as stripes.
    """
    return quality.summarize_missing_by_band(
        _read_panel(spark, data_dir), [COUNTRY, PERIOD], MISSINGNESS_BANDS
    )


@job
def indicator_outliers(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Return indicator values whose absolute z-score exceeds the outlier threshold.

    Outliers are reported for review only; no job removes them.
    """
    panel_df = nan_to_null(_read_panel(spark, data_dir))
    outliers_df = find_outliers(
        panel_df, [COUNTRY, PERIOD, TOOL], config.indicators, config.outlier_threshold
    )
    return outliers_df.withColumnsRenamed(
        {"variable": "indicator", "value": "obs_value"}
    )


@job
def standardized_model_frame(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Keep the complete rows and express every indicator in standard deviations from its mean.

    These are the values that the models see. The job fails if no row is complete.
    """
    standardized_df = sample.standardize_model_rows(
        _read_panel(spark, data_dir), config.indicators
    )
    return standardized_df.select(
        COUNTRY, PERIOD, TOOL, BINARY, INTENSITY, *config.indicators
    )


@job
def prune_collinear_indicators(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Report which indicators the models drop due to high correlation with an earlier indicator.

    The order of ``config.indicators`` determines which indicator in a collinear pair is retained.
    """
    model_df = sample.select_model_rows(_read_panel(spark, data_dir), config.indicators)
    pairs = correlations(model_df, config.indicators).collect()
    corr_matrix = {(pair.later, pair.earlier): pair.correlation for pair in pairs}
    return create_small_dataframe(
        spark,
        check_collinearity(config.indicators, corr_matrix, config.max_correlation),
        "indicator string, indicator_no int, closest_earlier string,"
        " correlation double, kept boolean",
    )


@job
def separation_guard(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Check each indicator for separation of active and inactive quarters, overall and by country.

    A logit has no finite estimate under separation. The overall rows have a null country.
    """
    model_df = sample.select_model_rows(_read_panel(spark, data_dir), config.indicators)
    separation_df = check_separation(
        model_df, config.indicators, BINARY, also_by=COUNTRY
    )
    return separation_df.withColumnRenamed("variable", "indicator")


@job
def build_design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Save the sparse design matrix with both outcomes and return control totals per term.

    The terms are the intercept, the standardized indicators and a dummy for each period except the
    first. Totals are computed from the saved rows.
    """
    model_df = with_outcomes(
        sample.select_model_rows(_read_panel(spark, data_dir), config.indicators)
    )
    matrix = design_matrix(model_df, config.indicators, PERIOD, _MATRIX_LABELS)
    writer = OutputWriter.of(spark, "design", output_dir).within("design_matrix")
    saved_matrix = DesignMatrix(**writer.parquet_all(matrix._asdict()))
    return saved_matrix.term_sums({"dot_binary": "y_binary", "dot_count": "y_count"})


@job
def dense_design_matrix(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Return the design matrix with one column per term, for tools that require dense input.

    Each row also includes its country, period, policy tool and both outcomes.
    """
    model_df = with_outcomes(
        sample.select_model_rows(_read_panel(spark, data_dir), config.indicators)
    )
    return build_dense_matrix(model_df, config.indicators, PERIOD, _MATRIX_LABELS)
