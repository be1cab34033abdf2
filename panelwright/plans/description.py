"""Descriptive statistics for an analysis sample, computed in as few passes as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, struct

from panelwright.config import AnalysisConfig
from panelwright.functions.expressions import as_column
from panelwright.functions.missing import count_missing_per_row
from panelwright.operators.distributions import outcome_class
from panelwright.operators.quality import (
    missing_count_aggregates,
    compute_panel_shape_from_counts,
    rank_missing_counts,
)
from panelwright.plans import figures
from panelwright.plans.sample import (
    BINARY,
    COUNTRY,
    INTENSITY,
    PERIOD,
    with_analysis_readiness,
)
from panelwright.runtime import materialize


def build_descriptive_tables(
    sample: DataFrame, indicators: Sequence[str], config: AnalysisConfig
) -> dict[str, DataFrame]:
    """Build the summary, missing counts, trends, correlations and histograms, keyed by output path.

    One scan of all columns computes the totals per period and outcome that most tables share. The
    country count, correlations and histogram bins then read only the columns they need.
    With no indicators, the correlation and histogram tables are empty but keep their schema.
    """
    variables = list(indicators) or [INTENSITY]
    totals = materialize(_aggregate_by_period_and_outcome(sample, variables))
    shape = compute_panel_shape_from_counts(
        totals, sample.select(COUNTRY), len(sample.columns)
    )
    extremes = totals.select(col("outcome").alias(BINARY), inline("extremes"))
    indicator_tables = {
        "figures/correlations": figures.compute_correlation_triangle(sample, variables),
        "figures/indicator_histograms": figures.compute_indicator_histograms(
            sample, variables, extremes
        ),
    }
    return {
        "sample_summary": with_analysis_readiness(shape, sample, config),
        "sample_missing_values": rank_missing_counts(totals, sample.columns),
        "figures/trends": figures.compute_trends_from_sums(totals),
        **{
            path: df if indicators else df.limit(0)
            for path, df in indicator_tables.items()
        },
    }


def _aggregate_by_period_and_outcome(
    sample: DataFrame, variables: Sequence[str]
) -> DataFrame:
    extremes = (
        struct(*(agg_func(as_column(x)).alias(x) for x in variables))
        for agg_func in (F.min, F.max)
    )
    return sample.groupBy(PERIOD, outcome_class(BINARY).alias("outcome")).agg(
        *missing_count_aggregates(sample),
        count_if(count_missing_per_row(sample) == 0).alias("n_complete"),
        *figures.outcome_aggregates(),
        array(*extremes).alias("extremes"),
    )
