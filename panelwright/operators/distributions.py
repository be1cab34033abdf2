"""Variable distributions grouped by a binary outcome. Missing values must be null, not NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from panelwright.functions.expressions import (
    array_of,
    literal,
    array_per_column,
    quoted,
)
from panelwright.operators.reshape import (
    aggregate_columns,
    melt,
    explode_labeled_arrays,
)


def outcome_class(outcome: str) -> Column:
    """Return the outcome if it is exactly 0 or 1, and null otherwise."""
    return expr("if({0} = 0 or {0} = 1, {0}, null)".format(quoted(outcome)))


def _filter_binary_outcomes(df: DataFrame, outcome: str) -> DataFrame:
    """Keep rows whose outcome is exactly 0 or 1, and add it as the integer column ``outcome``."""
    binary_df = df.where(f"{quoted(outcome)} = 0 or {quoted(outcome)} = 1")
    return binary_df.withColumn("outcome", expr(f"int({quoted(outcome)})"))


def compute_histograms(
    df: DataFrame,
    variables: Sequence[str],
    outcome: str,
    bins: int,
    weight: str | None = None,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Compute a density histogram per variable and outcome over its own range, including empty bins.

    Bins are left-closed, and the last is also right-closed. A zero-width range is padded by 0.5 on
    each side. ``weight`` names a column of frequency weights. Passing ``extremes``, a small
    DataFrame with the same per-outcome ranges as ``df``, avoids one of the two passes.
    """
    keys = ["variable", "outcome"]
    weighted_df = _filter_binary_outcomes(df, outcome).withColumn(
        "_weight", expr(quoted(weight) if weight else "1L")
    )
    margin = "if(min({0}) = max({0}), 0.5D, 0D)"
    bound_exprs = {"low": f"min({{0}}) - {margin}", "high": f"max({{0}}) + {margin}"}
    range_source_df = (
        weighted_df if extremes is None else _filter_binary_outcomes(extremes, outcome)
    )
    ranges_df = aggregate_columns(
        range_source_df, ["outcome"], variables, "variable", bound_exprs
    )

    long_df = melt(weighted_df, ["outcome", "_weight"], variables, "variable", "value")
    bin_no = expr(
        f"int(least(floor((value - low) / (high - low) * {bins}), {bins - 1}))"
    )
    counts_df = (
        long_df.where("value is not null")
        .join(
            broadcast(ranges_df), keys
        )  # Safe to broadcast: at most two rows per variable
        .groupBy(*keys, "low", "high", bin_no.alias("bin_no"))
        .agg(F.sum("_weight").alias("n"))
        .groupBy(*keys, "low", "high")  # collect_list receives at most one row per bin
        .agg(
            expr("map_from_entries(collect_list(struct(bin_no, n))) as counts"),
            F.sum("n").alias("total"),
        )
    )
    return counts_df.selectExpr(
        "*",
        f"(high - low) / {bins} as width",
        f"explode(sequence(0, {bins - 1})) as bin_no",
    ).selectExpr(
        *keys,
        "bin_no",
        "low + bin_no * width as bin_low",
        "low + bin_no * width + width as bin_high",
        "coalesce(counts[bin_no], 0) as n_values",
        "coalesce(counts[bin_no], 0) / (total * width) as density",
    )


def approx_percentiles(
    df: DataFrame,
    variables: Sequence[str],
    outcome: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles per variable and outcome in one pass, using mergeable sketches.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` * group size.
    """
    quantiles_sql = ", ".join(literal(percentile / 100) for percentile in percentiles)
    accuracy = round(2 / rank_error)
    aggregations = {
        "n_values": "count({0})",
        "estimates": f"percentile_approx({{0}}, array({quantiles_sql}), {accuracy})",
    }
    binary_df = _filter_binary_outcomes(df, outcome)
    estimates_df = aggregate_columns(
        binary_df, ["outcome"], variables, "variable", aggregations
    )
    return estimates_df.selectExpr(
        "*", "posexplode(estimates) as (position, estimate)"
    ).select(
        "variable",
        "outcome",
        array_of(map(literal, percentiles))[col("position")].alias("percentile"),
        "n_values",
        "estimate",
    )


def profile_variables(
    df: DataFrame, group: str, variables: Sequence[str], outcome: str, entity: str
) -> DataFrame:
    """Compute count, distinct entities, mean, min and max per group, variable and outcome.

    Combinations with no non-null values are omitted.
    """
    entity_stats_df = (
        _filter_binary_outcomes(df, outcome)
        .where(f"isnotnull({quoted(group)})")
        .groupBy(group, "outcome", entity)
        .agg(
            array_per_column("count({0})", variables).alias("n"),
            array_per_column("sum({0})", variables).alias("total"),
            array_per_column("min({0})", variables).alias("lowest"),
            array_per_column("max({0})", variables).alias("highest"),
        )
    )
    return (
        explode_labeled_arrays(
            entity_stats_df, "variable", variables, ["n", "total", "lowest", "highest"]
        )
        .where("n > 0")
        .groupBy(group, "variable", "outcome")
        .agg(
            F.sum("n").alias("n_values"),
            count(entity).alias("n_entities"),
            expr("sum(total) / sum(n) as mean_value"),
            F.min("lowest").alias("min_value"),
            F.max("highest").alias("max_value"),
        )
    )
