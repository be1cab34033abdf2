"""Jobs that compute descriptive statistics for the panel's outcomes and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.config import DEFAULT_ANALYSIS, AnalysisConfig
from panelwright.jobs.registry import job
from panelwright.operators import distributions, roc
from panelwright.operators.columns import nan_to_null
from panelwright.operators.filters import drop_incomplete_rows
from panelwright.plans import figures
from panelwright.plans.analysis import is_active
from panelwright.plans.sample import BINARY, COUNTRY, TOOL
from panelwright.runtime import coalesce_large_scan
from panelwright.sources.tables import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
PERCENTILE_RANK_ERROR = 0.001
AUC_ERROR = 0.002

_PANEL_COLUMN_RENAMES = {"variable": "indicator", "n_entities": "n_countries"}


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, "analysis_panel"))


@job
def policy_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activation rate and mean intensity per quarter, labeling crisis periods.

    ``policy_binary`` is not capped at 1, so a month with two actions counts twice in the rate.
    """
    return figures.compute_trends(_read_panel(spark, data_dir))


@job
def indicator_correlations(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compute correlations between indicators using pairwise-complete observations.

    ``n_pairs`` is the sample size of each correlation, which varies because the indicators start
    in different years.
    """
    return figures.compute_correlation_triangle(
        _read_panel(spark, data_dir), config.indicators
    )


@job
def indicator_histograms(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compute each indicator's histogram for quarters with and without a policy action.

    Densities keep the two classes comparable even though actions are rare. Outcomes other than 0
    and 1 are excluded.
    """
    return figures.compute_indicator_histograms(
        _read_panel(spark, data_dir), config.indicators
    )


@job
def indicator_profile_by_outcome(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compute the mean and range of each indicator by policy tool and binary outcome.

    ``n_countries`` shows when a difference is based on only a few countries.
    """
    panel_df = _read_panel(spark, data_dir)
    profile_df = distributions.profile_variables(
        panel_df, TOOL, config.indicators, BINARY, COUNTRY
    )
    return profile_df.withColumnsRenamed(_PANEL_COLUMN_RENAMES)


@job
def approx_indicator_quantiles(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Estimate each indicator's percentiles by outcome, with a rank error of at most 0.1%.

    Unlike means, percentiles show whether actions cluster in the tails. The panel is scanned once,
    without sorting.
    """
    panel_df = coalesce_large_scan(_read_panel(spark, data_dir))
    percentiles_df = distributions.approx_percentiles(
        panel_df, config.indicators, BINARY, PERCENTILES, PERCENTILE_RANK_ERROR
    )
    return percentiles_df.withColumnsRenamed(_PANEL_COLUMN_RENAMES)


@job
def indicator_roc_curves(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compute the full ROC curve of each indicator as a predictor of policy action.

    Each point has the true and false positives from predicting an action whenever the indicator
    is at or above that threshold.
    """
    score_counts_df = roc.count_variable_scores(
        _read_panel(spark, data_dir), [], config.indicators, is_active()
    )
    return roc.roc_points(score_counts_df, ["variable"]).withColumnsRenamed(
        _PANEL_COLUMN_RENAMES
    )


@job
def indicator_auc_by_tool(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compute each indicator's exact AUC as a univariate predictor of action, per policy tool.

    An AUC of 0.5 means no signal. Below 0.5, low values are associated with action.
    """
    panel_df = drop_incomplete_rows(_read_panel(spark, data_dir), [TOOL])
    score_counts_df = roc.count_variable_scores(
        panel_df, [TOOL], config.indicators, is_active()
    )
    return roc.exact_auc(score_counts_df, [TOOL, "variable"]).withColumnsRenamed(
        _PANEL_COLUMN_RENAMES
    )


@job
def approx_indicator_auc(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Estimate each indicator's AUC to within 0.002, without sorting or shuffling the panel.

    Use this for large panels where an exact ROC curve is too expensive. Row counts are exact.
    """
    panel_df = coalesce_large_scan(_read_panel(spark, data_dir))
    auc_df = roc.approx_auc(panel_df, config.indicators, is_active(), AUC_ERROR)
    return auc_df.withColumnsRenamed(_PANEL_COLUMN_RENAMES)
