"""Data tables for the study's figures, independent of any plotting tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, substring, try_divide

from panelwright.functions.labels import display_name, lookup_label
from panelwright.functions.numbers import round_half_even
from panelwright.operators.distributions import compute_histograms
from panelwright.operators.moments import correlations
from panelwright.plans.sample import BINARY, INTENSITY, PERIOD

# Crisis years to annotate on the time axis.
CRISES = {"1997": "Asian Crisis", "2008": "2008 Crisis", "2020": "COVID-19"}

INDICATOR_BINS = 30
SCORE_BINS = 50
RATE_DIGITS = 4


def compute_trends(panel: DataFrame) -> DataFrame:
    """Compute the activation rate and mean intensity per period, and label crisis years."""
    return compute_trends_from_sums(panel.groupBy(PERIOD).agg(*outcome_aggregates()))


def outcome_aggregates() -> list[Column]:
    """Return the aggregates :func:`compute_trends_from_sums` needs, for use in a shared pass."""
    return [
        count(BINARY).alias("n_binary"),
        F.sum(BINARY).alias("sum_binary"),
        count(INTENSITY).alias("n_intensity"),
        F.sum(INTENSITY).alias("sum_intensity"),
    ]


def compute_trends_from_sums(sums: DataFrame) -> DataFrame:
    """Compute trends from full or partial per-period :func:`outcome_aggregates`."""
    rate = round_half_even(
        try_divide(F.sum("sum_binary"), F.sum("n_binary")), RATE_DIGITS
    )
    intensity = try_divide(F.sum("sum_intensity"), F.sum("n_intensity"))
    return (
        sums.where(col(PERIOD).isNotNull())
        .groupBy(PERIOD)
        .agg(
            F.sum("n_binary").alias("total_obs"),
            coalesce(F.sum("sum_binary"), lit(0.0)).alias("activations"),
            rate.alias("activation_rate"),
            (rate * 100).alias("rate_pct"),
            round_half_even(intensity, RATE_DIGITS).alias("avg_intensity"),
            lookup_label(substring(PERIOD, 1, 4), CRISES).alias("crisis"),
        )
    )


def compute_correlation_triangle(
    panel: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Compute the lower triangle of the indicators' correlation matrix."""
    renames = {"later": "row_indicator", "earlier": "column_indicator"}
    return correlations(panel, indicators).withColumnsRenamed(renames)


def compute_indicator_histograms(
    panel: DataFrame, indicators: Sequence[str], extremes: DataFrame | None = None
) -> DataFrame:
    """Compute each indicator's histogram for quarters with and without a policy action."""
    bins = compute_histograms(
        panel, indicators, BINARY, INDICATOR_BINS, extremes=extremes
    )
    return bins.select(
        col("variable").alias("indicator"),
        display_name("variable", indicators).alias("display_name"),
        expr("* except (variable)"),
    )


def compute_score_histograms(score_counts: DataFrame) -> DataFrame:
    """Compute histograms of fitted probabilities for quarters with and without a policy action."""
    counts_by_outcome = score_counts.selectExpr(
        "score", "stack(2, 1, n_active, 0, n_inactive) as (outcome, n)"
    ).where("n > 0")
    return compute_histograms(
        counts_by_outcome, ["score"], "outcome", SCORE_BINS, weight="n"
    ).drop("variable")
