"""Compare each model job on the analysis panel with dense reference fits of the same rows."""

import numpy as np
import pandas as pd
import pytest

from panelwright.jobs import models, sample, sample_sql
from panelwright.plans.sample import select_model_rows
from panelwright.sources.tables import read_table
from tests import brute_force as dense
from tests.brute_force import INDICATORS
from tests.support import assert_close, get_data_dir, create_input_views


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def raw_rows(folder):
    return dense.complete(pd.read_parquet(f"{folder}/analysis_panel.parquet"))


@pytest.fixture(scope="module")
def rows(raw_rows):
    return dense.standardize(raw_rows)


@pytest.fixture(scope="module")
def logit(rows):
    return fit_period_logit(rows, INDICATORS)


@pytest.fixture(scope="module")
def scores(rows, logit):
    estimation_rows = dense.drop_constant_outcome_groups(rows, "period")
    return (
        pd.Series(logit.fitted, estimation_rows.index)
        .reindex(rows.index)
        .fillna(rows.active)
    )


def fit_period_logit(rows, regressors):
    estimation_rows = dense.drop_constant_outcome_groups(rows, "period")
    return dense.logit(
        dense.matrix(estimation_rows, regressors, "period"), estimation_rows.active
    )


def fit_period_negative_binomial(rows, regressors):
    estimation_rows = rows[rows.groupby("period").y.transform("sum") > 0]
    return dense.negative_binomial(
        dense.matrix(estimation_rows, regressors, "period"), estimation_rows.y
    )


def fit_period_least_squares(rows, regressors):
    return dense.least_squares(dense.matrix(rows, regressors, "period"), rows.y)


def to_indexed_pandas(df, *keys):
    return df.toPandas().set_index(list(keys)).sort_index()


def assert_estimates(table, fit, terms=INDICATORS):
    assert sorted(table.index) == sorted(terms)
    assert_close(table.coef, fit.coef[table.index])
    if "std_error" in table:
        assert_close(table.std_error, fit.std_error[table.index])


def test_dense_design_matrix(spark, folder, rows):
    sort_keys = ["country_code", "period", "y_count", "y_binary", *INDICATORS]
    table = sample.dense_design_matrix(spark, folder).toPandas().sort_values(sort_keys)
    sorted_rows = rows.assign(y_count=rows.y, y_binary=rows.active).sort_values(
        sort_keys
    )
    expected = sorted_rows[["y_binary", "y_count"]].join(
        dense.matrix(sorted_rows, INDICATORS, "period")
    )
    assert list(table.columns[3:]) == list(expected.columns)
    assert_close(table[expected.columns], expected)


def test_logit(spark, folder, rows, logit):
    table = to_indexed_pandas(models.activation_logit(spark, folder), "term")
    assert_estimates(table, logit)
    assert_close(
        np.log(table.p_value), np.log(dense.normal_p_values(logit)[table.index])
    )
    assert list(table.stars) == [
        "*" * sum(p < a for a in (0.01, 0.05, 0.1)) for p in table.p_value
    ]
    assert set(table.n_obs) == {len(rows)}


def test_l1_logit(spark, folder, rows):
    table = to_indexed_pandas(models.activation_logit_l1(spark, folder), "term")
    fit = dense.l1_logit(dense.matrix(rows, INDICATORS, "period"), rows.active)
    assert_estimates(table, fit)
    assert_close(table.log_likelihood, fit.log_likelihood)
    assert table.p_value.isna().all()


def test_negative_binomial(spark, folder, rows):
    table = to_indexed_pandas(models.intensity_negative_binomial(spark, folder), "term")
    fit = fit_period_negative_binomial(rows, INDICATORS)
    assert_estimates(table, fit)
    assert_close(table.alpha, fit.alpha)
    assert_close(np.log(table.p_value), np.log(dense.normal_p_values(fit)[table.index]))


def test_least_squares_reports_all_terms(spark, folder, rows):
    table = to_indexed_pandas(models.intensity_ols(spark, folder), "term")
    fit = fit_period_least_squares(rows, INDICATORS)
    assert_estimates(table, fit, fit.coef.index)
    t_values = (fit.coef / fit.std_error)[table.index]
    dof = len(rows) - len(table)
    assert_close(
        np.log(table.p_value), np.log([dense.student_p_value(t, dof) for t in t_values])
    )


def test_fit_statistics(spark, folder, rows, logit):
    table = to_indexed_pandas(models.model_fit_statistics(spark, folder), "model")
    count_model = fit_period_negative_binomial(rows, INDICATORS)
    ols = fit_period_least_squares(rows, INDICATORS)
    intercept = dense.matrix(rows, [])
    log_likelihoods = np.array(
        [fit.log_likelihood for fit in (logit, count_model, ols)]
    )
    unexplained_fractions = [
        logit.log_likelihood / dense.logit(intercept, rows.active).log_likelihood,
        count_model.log_likelihood
        / dense.negative_binomial(intercept, rows.y).log_likelihood,
        (rows.y - ols.fitted).var() / rows.y.var(),
    ]
    assert list(table.index) == ["logit", "negative_binomial", "ols"]
    assert list(table.n_params - len(ols.coef)) == [0, 1, 0]
    assert_close(table.log_likelihood, log_likelihoods)
    assert_close(table.aic, 2 * table.n_params - 2 * log_likelihoods)
    assert_close(1 - table.r_squared, unexplained_fractions)
    assert_close(table.activation_rate, rows.active.mean())


def test_marginal_effects(spark, folder, rows):
    table = to_indexed_pandas(models.marginal_effects(spark, folder), "term")
    regressors = dense.select_non_collinear_indicators(rows)
    assert_estimates(table, fit_period_logit(rows, regressors), regressors)
    assert_close(table.marginal_effect, table.coef * rows.active.var(ddof=0))
    assert list(table.direction) == list(
        np.where(table.coef > 0, "positive", "negative")
    )


def test_score_histograms(spark, folder, rows, scores):
    table = to_indexed_pandas(
        models.activation_score_histograms(spark, folder), "outcome", "bin_no"
    )
    for outcome in (0, 1):
        counts, edges = np.histogram(scores[rows.active == outcome], 50)
        assert list(table.n_values[outcome]) == list(counts)
        assert_close(table.bin_low[outcome], edges[:-1])
        assert_close(table.density[outcome], counts / counts.sum() / np.diff(edges))


def test_roc_curve(spark, folder, rows, scores):
    points = to_indexed_pandas(models.activation_roc_curve(spark, folder), "point_no")
    true_positives = rows.active.groupby(scores.round(13)).sum().iloc[::-1].cumsum()
    assert_close(points.threshold, true_positives.index)
    assert list(points.true_positives) == list(true_positives)


def test_model_auc_matches_area_under_saved_roc_curve(
    spark, folder, rows, scores, outputs
):
    [result] = models.activation_model_auc(spark, folder, outputs.folder).collect()
    assert (result.n_active, result.n_inactive) == (
        rows.active.sum(),
        (1 - rows.active).sum(),
    )
    assert_close(result.auc, dense.auc(rows.active, scores))
    points = to_indexed_pandas(
        spark.read.parquet(outputs.path("roc_points")), "point_no"
    )
    assert_close(np.trapezoid([0, *points.tpr], [0, *points.fpr]), result.auc)


def test_logit_with_country_effects(spark, folder, rows):
    table = to_indexed_pandas(
        models.activation_logit_country_effects(spark, folder), "term"
    )
    estimation_rows = dense.drop_constant_outcome_groups(rows, "country_code", "period")
    x = dense.matrix(estimation_rows, INDICATORS, "period", "country_code")
    assert_estimates(table, dense.logit(x, estimation_rows.active))
    expected_counts = (
        len(estimation_rows),
        estimation_rows.country_code.nunique(),
        estimation_rows.period.nunique(),
    )
    assert (
        tuple(table.iloc[0][["n_obs", "n_countries", "n_periods"]]) == expected_counts
    )


def test_least_squares_with_country_effects(spark, folder, rows):
    table = to_indexed_pandas(
        models.intensity_ols_country_effects(spark, folder), "term"
    )
    fit = dense.least_squares(
        dense.matrix(rows, INDICATORS, "period", "country_code"), rows.y
    )
    assert_estimates(table, fit)
    assert_close(table.r_squared, 1 - (rows.y - fit.fitted).var() / rows.y.var())
    assert set(table.n_countries) == {rows.country_code.nunique()}


def test_logit_of_any_tool(spark, folder, raw_rows):
    table = to_indexed_pandas(models.activation_logit_any_tool(spark, folder), "term")
    aggregations = dict.fromkeys(INDICATORS, "mean") | {"active": "max"}
    country_quarters = raw_rows.groupby(["country_code", "period"], as_index=False).agg(
        aggregations
    )
    assert_estimates(
        table, fit_period_logit(dense.standardize(country_quarters), INDICATORS)
    )
    assert set(table.n_obs) == {len(country_quarters)}


def test_logit_by_tool(spark, folder, rows):
    table = to_indexed_pandas(
        models.activation_logit_by_tool(spark, folder), "policy_tool", "term"
    )
    rows_by_tool = {
        tool: tool_rows
        for tool, tool_rows in rows.groupby("policy_tool")
        if min(tool_rows.active.sum(), (1 - tool_rows.active).sum()) >= 20
    }
    assert set(table.index.levels[0]) == set(rows_by_tool)
    for tool, tool_rows in rows_by_tool.items():
        fit = dense.logit(dense.matrix(tool_rows, INDICATORS), tool_rows.active)
        assert_estimates(table.loc[tool], fit, fit.coef.index)
        assert set(table.n_obs[tool]) == {len(tool_rows)}


def test_country_models(spark, folder, rows):
    table = to_indexed_pandas(
        models.country_models_with_fallback(spark, folder),
        "country_code",
        "model",
        "term",
    )
    assert len(table) == rows.country_code.nunique() * 2 * 8
    estimators = {
        "logit": (dense.logit, "active"),
        "l1_logit": (dense.l1_logit, "active"),
        "negative_binomial": (dense.negative_binomial, "y"),
        "ols": (dense.least_squares, "y"),
    }
    for (country, model), terms in table[table.is_unique].groupby(level=[0, 1]):
        country_rows = rows[rows.country_code == country]
        estimator, outcome = estimators[terms.method.iloc[0]]
        fit = estimator(dense.matrix(country_rows, INDICATORS), country_rows[outcome])
        assert_estimates(terms.loc[country, model], fit, fit.coef.index)

    # Given enough rows of each outcome, the dense fits alone determine whether to expect a fallback.
    expected = {}
    for country, country_rows in rows.groupby("country_code"):
        if (
            min(country_rows.active.sum(), (1 - country_rows.active).sum()) >= 15
            and country_rows.period.nunique() > 20
        ):
            count_model = dense.negative_binomial(
                dense.matrix(country_rows, INDICATORS), country_rows.y
            )
            method = "negative_binomial" if count_model.alpha > 1e-5 else "ols"
            expected |= {
                (country, "logit"): "logit",
                (country, "negative_binomial"): method,
            }
    assert "negative_binomial" in expected.values()
    assert {key: table.method[key].iloc[0] for key in expected} == expected


def test_backtest(spark, folder, rows):
    table = to_indexed_pandas(
        models.activation_logit_backtest(spark, folder), "sample_name"
    )
    train = rows[rows.period <= "2015-Q4"]
    test = rows[rows.period > "2015-Q4"]
    fit = dense.logit(dense.matrix(train, INDICATORS), train.active)
    for name, split in {"train": train, "test": test}.items():
        eta = dense.matrix(split, INDICATORS) @ fit.coef
        log_loss = -dense.logit_log_likelihood(split.active, eta) / len(split)
        expected = [
            len(split),
            split.active.sum(),
            log_loss,
            dense.auc(split.active, eta),
        ]
        assert_close(table.loc[name], expected)


def test_policy_analysis_end_to_end(spark, folder, outputs):
    table = to_indexed_pandas(
        models.run_policy_analysis(spark, folder, outputs.folder), "model", "term"
    )
    analysis_sample = create_input_views(folder).sql(sample_sql.ANALYSIS_SAMPLE).df()
    rows = dense.standardize(dense.complete(analysis_sample))
    regressors = dense.select_non_collinear_indicators(rows)
    assert_estimates(table.loc["logit"], fit_period_logit(rows, regressors), regressors)
    assert_estimates(
        table.loc["negative_binomial"],
        fit_period_negative_binomial(rows, regressors),
        regressors,
    )
    assert_estimates(
        table.loc["ols"], fit_period_least_squares(rows, regressors), regressors
    )
    assert_close(
        table.marginal_effect["logit"], table.coef["logit"] * rows.active.var(ddof=0)
    )
    assert table.marginal_effect.drop("logit").isna().all()

    expected_counts = {
        "sample_summary": 1,
        "sample_missing_values": 19,
        "fit_statistics": 3,
        "coefficients": 3 * (len(regressors) + rows.period.nunique()),
        "figures/effects": len(regressors),
        "figures/trends": analysis_sample.period.nunique(),
        "figures/correlations": len(regressors) * (len(regressors) - 1) // 2,
        "figures/indicator_histograms": len(regressors) * 60,
        "figures/score_histograms": 100,
        "figures/roc_auc": 1,
    }
    assert {
        name: len(pd.read_parquet(outputs.path(name))) for name in expected_counts
    } == expected_counts
    assert pd.read_parquet(outputs.path("figures/roc_points")).tpr.max() == 1
