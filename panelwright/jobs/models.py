"""Jobs that fit policy reaction models to the analysis panel.

Unless noted otherwise, each job uses complete cases, indicators standardized over those rows, and
period fixed effects. Estimates are null where no unique finite solution exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelwright.config import DEFAULT_ANALYSIS, AnalysisConfig
from panelwright.functions.labels import stars
from panelwright.jobs.registry import job
from panelwright.models.estimators import (
    fit_l1_logit,
    fit_least_squares,
    fit_logit,
    fit_negative_binomial,
)
from panelwright.models.pooled import PooledSample, pooled
from panelwright.models.two_way import TwoWayFit, two_way_least_squares, two_way_logit
from panelwright.operators.roc import roc_points
from panelwright.plans import analysis, figures, robustness
from panelwright.plans.sample import COUNTRY, PERIOD, TOOL, select_model_rows
from panelwright.runtime import materialize, create_small_dataframe
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.tables import read_table

LAST_TRAINING_PERIOD = "2015-Q4"

_INFERENCE_COLUMNS = ("term", "coef", "std_error", "p_value", "stars")


def _load_model_rows(
    spark: SparkSession, data_dir: str, config: AnalysisConfig
) -> DataFrame:
    return select_model_rows(
        read_table(spark, data_dir, "analysis_panel"), config.indicators
    )


@contextmanager
def _open_pooled_sample(
    spark: SparkSession, data_dir: str, config: AnalysisConfig, counts: bool = False
) -> Iterator[PooledSample]:
    with analysis.full_sample(
        _load_model_rows(spark, data_dir, config), config.indicators, counts
    ) as sample:
        yield sample


def _build_two_way_table(spark: SparkSession, fit: TwoWayFit) -> DataFrame:
    model_stats = (fit.r_squared, fit.n_rows, fit.n_entities, fit.n_levels)
    return create_small_dataframe(
        spark,
        [(term, coef, *model_stats) for term, coef in fit.slopes.items()],
        "term string, coef double, r_squared double,"
        " n_obs bigint, n_countries bigint, n_periods bigint",
    )


@job
def run_policy_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Prepare and screen the sample, fit three models with fallbacks and build the figure tables.

    Returns the indicator estimates for each model. Saves all coefficients, fit statistics, the
    sample summary and the figure tables.
    """
    panel_df = read_table(spark, data_dir, "analysis_panel")
    result = analysis.run_analysis(
        panel_df, config, OutputWriter.of(spark, "analysis", output_dir)
    )
    return result.indicator_coefficients().select(
        "model", "term", "coef", "p_value", "stars", "marginal_effect", "n_obs"
    )


@job
def activation_logit(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Estimate each indicator's effect on the log-odds of a policy action.

    Periods with a constant outcome are included in ``n_obs`` but do not contribute to the
    indicator estimates.
    """
    with _open_pooled_sample(spark, data_dir, config) as sample:
        return sample.fit(fit_logit).coefficients().select(*_INFERENCE_COLUMNS, "n_obs")


@job
def activation_logit_l1(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Fit the L1-penalized logit, which handles separation but provides no p-values.

    The penalty has weight 1 and applies to the indicators and period dummies, not the intercept.
    """
    with _open_pooled_sample(spark, data_dir, config) as sample:
        coef_df = sample.fit(fit_l1_logit).coefficients()
    return coef_df.select("term", "coef", "p_value", "log_likelihood", "n_obs")


@job
def intensity_negative_binomial(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Estimate each indicator's effect on the action count, allowing for overdispersion.

    The variance is mu + alpha * mu**2. No fit exists if a count is negative or alpha tends to 0.
    """
    with _open_pooled_sample(spark, data_dir, config, counts=True) as sample:
        coef_df = sample.fit(fit_negative_binomial).coefficients()
    return coef_df.select(*_INFERENCE_COLUMNS, "alpha", "n_obs")


@job
def intensity_ols(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Fit an OLS model of the action count and return all terms, including the dummies.

    Serves as a baseline check on the count model. Standard errors are classical (non-robust).
    """
    with _open_pooled_sample(spark, data_dir, config, counts=True) as sample:
        coef_df = sample.fit(fit_least_squares).coefficients(all_terms=True)
    return coef_df.select(*_INFERENCE_COLUMNS, "n_obs")


@job
def model_fit_statistics(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compare the logit, count and linear models by likelihood, AIC and explained variation.

    Fallbacks are disabled, so a model that cannot be fitted has null statistics.
    """
    with _open_pooled_sample(spark, data_dir, config, counts=True) as sample:
        return analysis.fit_statistics(analysis.fit_models(sample, fallbacks={})).drop(
            "method"
        )


@job
def marginal_effects(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compute marginal effects per standard deviation after dropping collinear indicators.

    Effects are evaluated at the sample activation rate to convert log-odds coefficients into
    changes in probability.
    """
    with (
        analysis.build_period_cells(
            _load_model_rows(spark, data_dir, config), config.indicators
        ) as cells,
        pooled(
            cells, analysis.drop_collinear_indicators(cells, config.max_correlation)
        ) as sample,
    ):
        effects_df = analysis.effects(sample.fit(fit_logit))
    return effects_df.select("term", "coef", "marginal_effect", "direction", "p_value")


@job
def activation_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Save the fitted logit and each row's predicted log-odds and probability of an action.

    The saved model includes the means and standard deviations, so it can score new data. In
    periods with a constant outcome, the predicted probability equals that outcome.
    """
    model_df = _load_model_rows(spark, data_dir, config)
    with analysis.full_sample(model_df, config.indicators) as sample:
        scorer = sample.fit(fit_logit).scorer()
    activated = analysis.is_active().cast("int").alias("activated")
    scored_df = scorer.score(model_df).select(
        COUNTRY, PERIOD, TOOL, activated, "eta", "p_hat"
    )
    tables = {
        "activation_model": scorer.to_table(spark),
        "activation_scores": scored_df,
    }
    return OutputWriter.of(spark, "scores", output_dir).parquet_all(tables)[
        "activation_scores"
    ]


@job
def activation_score_histograms(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compute histograms of fitted probabilities for quarters with and without an action.

    Less overlap means the logit discriminates better between the two classes.
    """
    with _open_pooled_sample(spark, data_dir, config) as sample:
        score_counts = analysis.compute_score_counts(sample.fit(fit_logit))
        return materialize(figures.compute_score_histograms(score_counts))


@job
def activation_roc_curve(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Compute the fitted logit's true and false positives at each probability threshold.

    Use this to choose a classification threshold for predicting an action.
    """
    with _open_pooled_sample(spark, data_dir, config) as sample:
        return roc_points(analysis.compute_score_counts(sample.fit(fit_logit)))


@job
def activation_model_auc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AnalysisConfig = DEFAULT_ANALYSIS,
) -> DataFrame:
    """Save the fitted logit's unbinned ROC curve and return its AUC.

    The AUC is in-sample; see ``activation_logit_backtest`` for out-of-time evaluation.
    """
    writer = OutputWriter.of(spark, "roc", output_dir)
    with _open_pooled_sample(spark, data_dir, config) as sample:
        return writer.parquet_all(analysis.build_roc_tables(sample.fit(fit_logit)))[
            "roc_auc"
        ]


@job
def activation_logit_country_effects(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Fit the logit with country and period fixed effects, using only within-country variation.

    Countries and periods with a constant outcome are uninformative and are dropped. The reported
    counts refer to the remaining sample.
    """
    model_df = _load_model_rows(spark, data_dir, config)
    with analysis.build_period_cells(
        model_df, config.indicators, keys=[COUNTRY]
    ) as cells:
        fit = two_way_logit(cells, COUNTRY, config.indicators)
    return _build_two_way_table(spark, fit).drop("r_squared")


@job
def intensity_ols_country_effects(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Fit an OLS model of the action count with country and period fixed effects.

    The estimates match the full dummy-variable regression for any number of countries.
    """
    model_df = _load_model_rows(spark, data_dir, config)
    with analysis.build_period_cells(
        model_df, config.indicators, counts=True, keys=[COUNTRY]
    ) as cells:
        return _build_two_way_table(
            spark, two_way_least_squares(cells, COUNTRY, config.indicators)
        )


@job
def activation_logit_any_tool(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Model whether a country used any tool, with one observation per country-quarter.

    The main logit implicitly weights each country by its number of tools.
    """
    quarterly_df = robustness.without_tools(
        _load_model_rows(spark, data_dir, config), config.indicators
    )
    with analysis.full_sample(
        quarterly_df, config.indicators, keys=[COUNTRY]
    ) as sample:
        return (
            sample.fit(fit_logit)
            .coefficients()
            .select("term", "coef", "std_error", "n_obs")
        )


@job
def activation_logit_by_tool(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Fit one logit per tool, without period effects, to estimate tool-specific responses.

    Tools with fewer than 20 rows in either outcome class are excluded.
    """
    estimates_df = robustness.logit_by_tool(
        _load_model_rows(spark, data_dir, config), config.indicators
    )
    return estimates_df.select(
        TOOL, "term", "coef", "std_error", "n_obs", "activations"
    )


@job
def country_models_with_fallback(
    spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT_ANALYSIS
) -> DataFrame:
    """Fit a logit and a count model per country; ``method`` shows whether a fallback was used.

    Short series often show separation or lack overdispersion, and then fall back to an L1 logit or
    OLS. ``is_unique`` is false if some coefficients are still unidentified.
    """
    estimates_df = robustness.models_by_country(
        _load_model_rows(spark, data_dir, config), config.indicators
    )
    return estimates_df.withColumn("stars", stars("p_value"))


@job
def activation_logit_backtest(
    spark: SparkSession,
    data_dir: str,
    config: AnalysisConfig = DEFAULT_ANALYSIS,
    last_training_period: str = LAST_TRAINING_PERIOD,
) -> DataFrame:
    """Backtest a logit without period effects using a chronological train/test split.

    A much worse loss or AUC on the test set than on the training set indicates concept drift.
    """
    model_df = _load_model_rows(spark, data_dir, config)
    return robustness.backtest(model_df, config.indicators, last_training_period)
