"""Build the analysis sample from the input dataset."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from panelwright.config import AnalysisConfig
from panelwright.errors import EmptyInputError
from panelwright.functions.missing import count_missing_per_row
from panelwright.operators.columns import (
    cast_to_schema,
    nan_to_null,
    find_existing_columns,
    rename_existing,
    require_columns,
    select_existing,
)
from panelwright.operators.filters import (
    drop_incomplete_rows,
    within_missing_ratio,
    in_period_range,
)
from panelwright.operators.lookup import lookup_join
from panelwright.operators.moments import scale_aggregate, parse_scales, standardize
from panelwright.operators.quality import compute_panel_shape
from panelwright.runtime import materialize
from panelwright.sources.schemas import OUTCOMES

log = logging.getLogger(__name__)

COUNTRY = "country_code"
PERIOD = "period"
TOOL = "policy_tool"
INTENSITY, BINARY = OUTCOMES


def select_variables(dataset: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Rename and select the configured variables that exist, casting numeric ones to double."""
    selected = select_existing(
        rename_existing(dataset, config.renames), config.variables
    )
    numeric_schema = StructType(
        [StructField(name, DoubleType()) for name in config.numeric_variables]
    )
    return nan_to_null(cast_to_schema(selected, numeric_schema))


def compute_filter_funnel(df: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Count the rows remaining per country after the period, country and missing-value filters."""
    in_range = _in_range(df, config)
    is_usable = in_range & within_missing_ratio(df, config.max_missing_ratio)
    counts = df.groupBy(*find_existing_columns(df, [COUNTRY])).agg(
        count("*").alias("n_rows"),
        count_if(in_range).alias("n_in_range"),
        count_if(is_usable).alias("n_usable"),
    )
    min_rows_predicate = "true"
    if _should_filter_countries(df, config):
        min_rows_predicate = (
            f"{COUNTRY} is not null and n_in_range >= {config.min_rows_per_country}"
        )
    return counts.selectExpr(
        "* except (n_usable)",
        f"if({min_rows_predicate}, n_in_range, 0) as n_enough",
        f"if({min_rows_predicate}, n_usable, 0) as n_kept",
    )


def filter_sample(df: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Filter by period range, minimum in-range rows per country, and missing-value ratio.

    To avoid shuffling the data, rows are counted per country first and only the countries below
    the minimum are anti-joined back. A filter is skipped if its column is absent.
    """
    warn_if_few_variables(df, config)
    funnel = materialize(compute_filter_funnel(df, config))
    n_rows, n_kept = funnel.agg(F.sum("n_rows"), F.sum("n_kept")).first()
    if not n_kept:
        raise EmptyInputError("no row is left after the sample filters")
    log.info("the sample filters removed %d of %d rows", n_rows - n_kept, n_rows)

    filtered = df.where(
        _in_range(df, config) & within_missing_ratio(df, config.max_missing_ratio)
    )
    if not _should_filter_countries(df, config):
        return filtered
    excluded_countries = funnel.where("n_in_range > n_enough").select(COUNTRY)
    sample = lookup_join(
        drop_incomplete_rows(filtered, [COUNTRY]),
        excluded_countries,
        [COUNTRY],
        "left_anti",
    )
    return select_existing(sample, df.columns)


def prepare_sample(dataset: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Select the analysis variables and apply the three sample filters."""
    return filter_sample(select_variables(dataset, config), config)


def warn_if_few_variables(panel: DataFrame, config: AnalysisConfig) -> None:
    """Warn if the panel has no outcome variable or fewer than two indicators."""
    if not find_existing_columns(panel, OUTCOMES):
        log.warning("the panel has no outcome variable")
    if len(find_existing_columns(panel, config.indicators)) < 2:
        log.warning("the panel has fewer than two indicators")


def summarize_panel(panel: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Summarize shape, periods, countries, missing data and analysis readiness in one row."""
    warn_if_few_variables(panel, config)
    return with_analysis_readiness(
        compute_panel_shape(panel, COUNTRY, PERIOD), panel, config
    )


def with_analysis_readiness(
    shape: DataFrame, panel: DataFrame, config: AnalysisConfig
) -> DataFrame:
    """Add outcome and indicator counts and an ``is_valid`` flag to a panel's shape summary."""
    return shape.withColumnRenamed("n_entities", "n_countries").selectExpr(
        "*",
        f"{len(find_existing_columns(panel, OUTCOMES))} as n_outcomes",
        f"{len(find_existing_columns(panel, config.indicators))} as n_indicators",
        "n_rows > 0 as is_valid",
    )


def compare_period_bounds(
    panel: DataFrame, first_period: str, last_period: str
) -> DataFrame:
    """Report whether each period is within the bounds under text and calendar comparison."""
    return panel.groupBy(PERIOD).agg(
        count("*").alias("n_rows"),
        in_period_range(PERIOD, first_period, last_period, "text").alias(
            "kept_as_text"
        ),
        in_period_range(PERIOD, first_period, last_period, "calendar").alias(
            "kept_by_calendar"
        ),
    )


def select_model_rows(panel: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return complete cases: rows with a country, a period, both outcomes and every indicator."""
    return drop_incomplete_rows(panel, _get_model_columns(panel, indicators))


def standardize_model_rows(panel: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return the complete cases with indicators z-scored over them. Raise if there are none."""
    completeness_predicate = (
        count_missing_per_row(panel, _get_model_columns(panel, indicators)) == 0
    )
    group_stats = (
        panel.groupBy(completeness_predicate)
        .agg(count("*"), scale_aggregate(indicators))
        .collect()
    )
    for is_complete, n_complete, scales in group_stats:
        if is_complete:
            log.info(
                "%d of %d rows are complete",
                n_complete,
                sum(row[1] for row in group_stats),
            )
            return standardize(
                select_model_rows(panel, indicators), parse_scales(indicators, scales)
            )
    raise EmptyInputError("no row has all the variables that the models need")


def _get_model_columns(panel: DataFrame, indicators: Sequence[str]) -> list[str]:
    columns = [COUNTRY, PERIOD, *OUTCOMES, *indicators]
    require_columns(panel, columns, "the panel")
    return columns


def _in_range(df: DataFrame, config: AnalysisConfig) -> Column:
    if PERIOD not in df.columns or not (config.first_period or config.last_period):
        return lit(True)
    return in_period_range(
        PERIOD, config.first_period, config.last_period, config.period_comparison
    )


def _should_filter_countries(df: DataFrame, config: AnalysisConfig) -> bool:
    return COUNTRY in df.columns and config.min_rows_per_country > 0
