"""Estimate which indicators affect the probability and the number of policy actions."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from panelwright.config import AnalysisConfig
from panelwright.errors import EmptyInputError
from panelwright.functions.numbers import truncate
from panelwright.models.cells import Cells, collapse
from panelwright.models.estimators import (
    LOGIT,
    NEGATIVE_BINOMIAL,
    OLS,
    Estimator,
    fit_l1_logit,
    fit_least_squares,
    fit_logit,
    fit_negative_binomial,
)
from panelwright.models.pooled import STATISTICS_SCHEMA, Model, PooledSample, pooled
from panelwright.operators.columns import find_existing_columns
from panelwright.operators.merge import union_with_source_label
from panelwright.operators.roc import compute_roc_and_auc
from panelwright.operators.screening import check_collinearity
from panelwright.plans import figures
from panelwright.plans.description import build_descriptive_tables
from panelwright.plans.sample import (
    BINARY,
    INTENSITY,
    PERIOD,
    select_model_rows,
    prepare_sample,
)
from panelwright.runtime import (
    map_concurrently,
    create_small_dataframe,
    run_concurrently,
)
from panelwright.sources.outputs import OutputWriter

log = logging.getLogger(__name__)

ESTIMATORS: Mapping[str, Estimator] = {
    LOGIT: fit_logit,
    NEGATIVE_BINOMIAL: fit_negative_binomial,
    OLS: fit_least_squares,
}
FALLBACKS: Mapping[str, Estimator] = {
    LOGIT: fit_l1_logit,
    NEGATIVE_BINOMIAL: fit_least_squares,
}


@dataclass(frozen=True)
class AnalysisResult:
    """Results of an analysis run. ``tables`` holds each saved table by its path in ``outputs``."""

    n_obs: int
    activations: int
    indicators: Sequence[str]
    tables: Mapping[str, DataFrame]
    outputs: OutputWriter

    def indicator_coefficients(self) -> DataFrame:
        """Return the three models' indicator coefficients, excluding the intercept and dummies."""
        return self.tables["coefficients"].where(col("term").isin(*self.indicators))


def is_active() -> Column:
    """Flag rows with any policy action. ``policy_binary`` is a monthly maximum and can exceed 1."""
    return col(BINARY) > 0


def action_count() -> Column:
    """Return the outcome column for the count and linear models."""
    return truncate(INTENSITY)


def with_outcomes(rows: DataFrame) -> DataFrame:
    """Add both model outcomes as integers: ``y_binary`` and ``y_count``."""
    outcomes = {
        "y_binary": is_active().cast("int"),
        "y_count": action_count().cast("long"),
    }
    return rows.withColumns(outcomes)


def build_period_cells(
    rows: DataFrame,
    indicators: Sequence[str],
    counts: bool = False,
    keys: Sequence[str] = (),
    outcome: str | None = None,
) -> AbstractContextManager[Cells]:
    """Aggregate rows into cells for a model with period effects.

    Set ``counts`` to also include the outcome for the intensity models.
    """
    count = action_count() if counts else None
    return collapse(rows, indicators, is_active(), count, PERIOD, keys, outcome)


@contextmanager
def full_sample(
    rows: DataFrame,
    indicators: Sequence[str],
    counts: bool = False,
    keys: Sequence[str] = (),
) -> Iterator[PooledSample]:
    """Yield a pooled sample for fitting on all indicators and the period dummies."""
    with build_period_cells(rows, indicators, counts, keys) as cells, pooled(
        cells, indicators
    ) as sample:
        yield sample


def drop_collinear_indicators(cells: Cells, max_correlation: float) -> list[str]:
    """Return the indicators that are not highly correlated with an earlier one."""
    results = check_collinearity(
        list(cells.scales), cells.correlations, max_correlation
    )
    for name, _, most_correlated, correlation, is_kept in results:
        if not is_kept:
            log.info(
                "dropping %s: its correlation with %s is %.3f",
                name,
                most_correlated,
                correlation,
            )
    return [result.variable for result in results if result.kept]


@contextmanager
def screened_sample(
    sample: DataFrame, config: AnalysisConfig, counts: bool = False
) -> Iterator[PooledSample]:
    """Yield a pooled sample for fitting, without collinear or perfectly separating indicators."""
    indicators = find_existing_columns(sample, config.indicators)
    if not indicators:
        raise EmptyInputError("the sample has none of the configured indicators")
    with build_period_cells(
        select_model_rows(sample, indicators), indicators, counts, outcome=BINARY
    ) as cells:
        log.info(
            "%d complete rows, %d of them with an action", cells.n_rows, cells.n_active
        )
        if separating := cells.separating:
            log.info(
                "dropping %s: the ranges under the two outcomes don't meet", separating
            )
        non_collinear = drop_collinear_indicators(cells, config.max_correlation)
        regressors = [name for name in non_collinear if name not in separating]
        with pooled(cells, regressors) as pooled_sample:
            yield pooled_sample


def fit_models(
    sample: PooledSample, fallbacks: Mapping[str, Estimator]
) -> dict[str, Model]:
    """Fit the logit, negative binomial and least squares models concurrently."""
    return map_concurrently(
        sample.cells.frame.sparkSession,
        lambda name, estimator: sample.fit(estimator, fallbacks.get(name)),
        ESTIMATORS,
    )


def fit_statistics(models: Mapping[str, Model]) -> DataFrame:
    """Return a row per model. ``method`` differs from ``model`` where a fallback was used."""
    spark = next(iter(models.values())).sample.cells.frame.sparkSession
    rows = [(name, *model.statistics()) for name, model in models.items()]
    return create_small_dataframe(spark, rows, f"model string, {STATISTICS_SCHEMA}")


def effects(logit: Model) -> DataFrame:
    """Return the logit's coefficients and marginal effects, each with its ``direction``."""
    effect = col("marginal_effect")
    direction = when(effect > 0, "positive").when(effect <= 0, "negative")
    return logit.coefficients().withColumn("direction", direction)


def compute_score_counts(logit: Model) -> DataFrame:
    """Return fitted probabilities as ROC score counts; empty if the fit did not converge."""
    scored = logit.scorer().score(logit.sample.cells.frame).where(lit(logit.converged))
    return scored.selectExpr(
        "p_hat as score", "n_active", "n_rows - n_active as n_inactive"
    )


def build_roc_tables(logit: Model) -> dict[str, DataFrame]:
    """Build the logit's in-sample ROC curve and AUC tables."""
    cells = logit.sample.cells
    scores = compute_score_counts(logit)
    class_counts = [
        f"{cells.n_active}L as n_active",
        f"{cells.n_rows - cells.n_active}L as n_inactive",
    ]
    curve, auc = compute_roc_and_auc(scores)
    return {"roc_points": curve, "roc_auc": auc.selectExpr(*class_counts, "auc")}


def run_analysis(
    dataset: DataFrame, config: AnalysisConfig, outputs: OutputWriter
) -> AnalysisResult:
    """Prepare the sample, fit the three models and save all results, overwriting earlier ones."""
    sample = outputs.parquet("sample", prepare_sample(dataset, config))
    with screened_sample(sample, config, counts=True) as pooled_sample:
        if not pooled_sample.cells.n_rows:
            raise EmptyInputError("no row has all the variables that the models need")
        if not pooled_sample.regressors and len(pooled_sample.cells.levels) < 2:
            raise EmptyInputError(
                "neither an indicator nor a period dummy is left as a regressor"
            )
        descriptive_tables, model_tables = run_concurrently(
            dataset.sparkSession,
            lambda: outputs.parquet_all(
                build_descriptive_tables(sample, pooled_sample.regressors, config)
            ),
            lambda: outputs.parquet_all(_build_model_tables(pooled_sample)),
        )
    cells = pooled_sample.cells
    tables = descriptive_tables | model_tables
    return AnalysisResult(
        cells.n_rows, cells.n_active, pooled_sample.regressors, tables, outputs
    )


def _build_model_tables(sample: PooledSample) -> dict[str, DataFrame]:
    models = fit_models(sample, FALLBACKS)
    for name, model in models.items():
        if model.fit.method != name:
            log.warning(
                "the %s model has no fit; using %s instead", name, model.fit.method
            )
    coefficients = {
        name: model.coefficients(all_terms=True) for name, model in models.items()
    }
    return {
        "coefficients": union_with_source_label("model", coefficients),
        "fit_statistics": fit_statistics(models),
        "figures/effects": effects(models[LOGIT]),
        "figures/score_histograms": figures.compute_score_histograms(
            compute_score_counts(models[LOGIT])
        ),
        **{
            f"figures/{name}": table
            for name, table in build_roc_tables(models[LOGIT]).items()
        },
    }
