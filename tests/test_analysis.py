"""Tests for analysis sample preparation, model fallbacks and error handling on synthetic panels."""

import logging
import math

import numpy as np
import pandas as pd
import pytest

from panelwright.config import DEFAULT_ANALYSIS, AnalysisConfig
from panelwright.errors import EmptyInputError
from panelwright.jobs import models
from panelwright.jobs import sample as sample_jobs
from panelwright.models.cells import collapse
from panelwright.models.estimators import fit_logit
from panelwright.operators.quality import summarize_missing
from panelwright.operators.screening import check_separation
from panelwright.plans import analysis, figures, sample
from panelwright.plans.description import build_descriptive_tables
from panelwright.sources.schemas import INDICATORS
from tests.support import bag, make_input_df, table, write_input


def make_panel_rows(outcome_fn, n_rows=120):
    """Generate complete panel rows, deriving policy actions from indicators with ``outcome_fn``."""
    values = pd.DataFrame(
        np.random.default_rng(3).normal(size=(n_rows, 7)), columns=INDICATORS
    )
    action_flags = outcome_fn(values) * 1.0
    keys = {
        "country_code": "NA",
        "period": [f"2005-Q{i % 3 + 1}" for i in range(n_rows)],
    }
    attributes = dict.fromkeys(
        ["policy_tool", "country_name", "income_level", "region"], "x"
    )
    outcomes = {"policy_binary": action_flags, "policy_intensity": action_flags}
    return values.assign(**keys, **attributes, **outcomes).to_dict("records")


def separated(values):
    return values.crg + values.rpp > 0


class TestSample:
    SCHEMA = "country_code string, year_quarter string, obs_bin int, crg double"
    CONFIG = AnalysisConfig(min_rows_per_country=2, max_missing_ratio=0.2)

    def test_min_rows_filter_runs_between_period_and_missing_value_filters(
        self, spark, caplog
    ):
        rows = [
            ("loses one to the period", "1989-Q4", 0, 1.0),
            ("loses one to the period", "1990-Q1", 0, 1.0),
            ("loses one to a gap", "1990-Q1", 1, 2.0),
            ("loses one to a gap", "1990-Q2", 0, math.nan),
            *[(None, "1990-Q1", 0, 1.0)] * 2,
        ]
        with caplog.at_level(logging.INFO, "panelwright"):
            sample_df = sample.prepare_sample(
                table(spark, self.SCHEMA, *rows), self.CONFIG
            )
        assert sample_df.dtypes[0] == ("policy_binary", "double")
        assert bag(sample_df) == bag([(1.0, 2.0, "loses one to a gap", "1990-Q1")])
        assert "removed 5 of 6 rows" in caplog.text
        assert "lacks these columns: policy_intensity" in caplog.text
        assert "fewer than two" in caplog.text

    def test_skips_filters_on_missing_columns(self, spark, caplog):
        assert (
            sample.prepare_sample(
                table(spark, "crg double", (1.0,)), self.CONFIG
            ).count()
            == 1
        )
        assert "no outcome" in caplog.text

    def test_filters_can_be_disabled(self, spark):
        config = AnalysisConfig(
            first_period="",
            last_period=None,
            min_rows_per_country=0,
            max_missing_ratio=1,
        )
        df = table(spark, self.SCHEMA, (None, None, None, None))
        assert sample.prepare_sample(df, config).count() == 1

    @pytest.mark.parametrize(
        "job",
        [
            sample_jobs.prepare_analysis_sample,
            sample_jobs.standardized_model_frame,
            sample_jobs.build_design_matrix,
        ],
        ids=lambda job: job.__name__,
    )
    def test_raises_when_all_rows_are_filtered_out(self, spark, tmp_path, job):
        with pytest.raises(EmptyInputError):
            job(spark, write_input(tmp_path, "analysis_panel", [{"period": "2005-Q1"}]))


class TestWholeAnalysis:
    def test_fallbacks_are_reported_under_original_model_names(self, spark, outputs):
        panel_df = make_input_df(spark, "analysis_panel", make_panel_rows(separated))
        result = analysis.run_analysis(panel_df, DEFAULT_ANALYSIS, outputs)
        assert bag(result.tables["fit_statistics"].select("model", "method")) == bag(
            [("logit", "l1_logit"), ("negative_binomial", "ols"), ("ols", "ols")]
        )
        terms = (
            result.indicator_coefficients()
            .toPandas()
            .set_index(["model", "term"])
            .sort_index()
        )
        assert terms.loc["logit", ["p_value", "stars"]].isna().all(axis=None)
        assert terms.marginal_effect["logit", "crg"] > 0
        assert terms.coef["negative_binomial"].equals(terms.coef["ols"])

    def test_collinear_and_separating_indicators_are_dropped(self, spark):
        rows = [
            row | {"dsr": -2 * row["crnf"]}
            for row in make_panel_rows(lambda values: values.crg > 0)
        ]
        panel_df = make_input_df(spark, "analysis_panel", rows).drop("cbpol")
        with analysis.screened_sample(panel_df, DEFAULT_ANALYSIS) as screened:
            assert screened.regressors == ["crnf", "rpp", "cpp", "reer"]

    @pytest.mark.parametrize(
        "outcomes", [(0, 0, 1, 1, 2), (0, 0, 2, 2, 2), (1, 0, 1, 0, 1)]
    )
    def test_collapse_matches_standalone_separation_check(self, spark, outcomes):
        rows = zip(outcomes, "ababa", (1, 2, 2, 3, 9), (1, 2, 3, 4, 0), strict=True)
        df = table(spark, "y double, level string, touch double, apart double", *rows)
        expected = (
            check_separation(df, ["touch", "apart"], "y").where("not kept").collect()
        )
        with collapse(df, ["touch", "apart"], level="level", outcome="y") as cells:
            assert cells.separating == [row.variable for row in expected]
            assert cells.level_rows == {"a": 3, "b": 2}

    def test_shared_aggregates_match_separately_computed_tables(self, spark):
        incomplete_rows = [
            {
                "country_code": "QZ",
                "period": "2008-Q1",
                "policy_binary": 2.0,
                "crg": 50.0,
            },
            {"period": "2009-Q1", "rpp": 1.0},
            {"policy_binary": 0.0, "policy_intensity": 3.0, "crg": -9.0},
        ]
        panel_df = make_input_df(
            spark, "analysis_panel", make_panel_rows(separated) + incomplete_rows
        )
        actual_tables = build_descriptive_tables(
            panel_df, ["crg", "rpp"], DEFAULT_ANALYSIS
        )
        expected_tables = {
            "sample_summary": sample.summarize_panel(panel_df, DEFAULT_ANALYSIS),
            "sample_missing_values": summarize_missing(panel_df),
            "figures/trends": figures.compute_trends(panel_df),
            "figures/indicator_histograms": figures.compute_indicator_histograms(
                panel_df, ["crg", "rpp"]
            ),
        }
        for path, expected_df in expected_tables.items():
            assert actual_tables[path].dtypes == expected_df.dtypes and bag(
                actual_tables[path]
            ) == bag(expected_df)

    def test_effects_are_empty_when_screening_drops_all_indicators(self, spark):
        panel_df = make_input_df(
            spark, "analysis_panel", make_panel_rows(lambda values: values.crg > 0)
        )
        with analysis.screened_sample(
            panel_df, AnalysisConfig(indicators=["crg"])
        ) as screened:
            assert analysis.effects(screened.fit(fit_logit)).isEmpty()

    def test_fits_models_with_only_period_dummies(self, spark, outputs):
        panel_df = make_input_df(
            spark, "analysis_panel", make_panel_rows(lambda values: values.crg > 0)
        )
        config = AnalysisConfig(indicators=["crg"], max_missing_ratio=1)
        result = analysis.run_analysis(panel_df, config, outputs)
        assert result.indicator_coefficients().isEmpty()
        assert result.tables["coefficients"].where("coef is not null").count() == 3 * 3
        with pytest.raises(
            EmptyInputError, match="neither an indicator nor a period dummy"
        ):
            analysis.run_analysis(panel_df.where("period = '2005-Q1'"), config, outputs)


class TestWithoutAFit:
    @pytest.fixture
    def folder(self, tmp_path):
        inactive_rows = [
            row | {"period": "2020-Q1"}
            for row in make_panel_rows(lambda values: values.crg > 9, 5)
        ]
        return write_input(
            tmp_path, "analysis_panel", make_panel_rows(separated) + inactive_rows
        )

    def test_estimates_are_null_but_rows_are_counted(self, spark, folder):
        expected = [(name, None, None, None, None, 125) for name in INDICATORS]
        assert bag(models.activation_logit(spark, folder)) == bag(expected)

    def test_scores_only_periods_with_constant_outcome(self, spark, folder):
        scores_df = models.activation_scores(spark, folder).select("eta", "p_hat")
        assert bag(scores_df) == bag([(None, None)] * 120 + [(None, 0.0)] * 5)

    def test_histograms_are_empty_and_auc_is_null(self, spark, folder):
        assert models.activation_score_histograms(spark, folder).isEmpty()
        [(n_active, n_inactive, auc)] = models.activation_model_auc(
            spark, folder
        ).collect()
        assert (n_active + n_inactive, auc) == (125, None)

    def test_backtest_returns_row_counts_with_null_metrics(self, spark, folder):
        result_df = models.activation_logit_backtest(spark, folder).drop("n_active")
        assert bag(result_df) == bag(
            [("train", 120, None, None), ("test", 5, None, None)]
        )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (models.activation_logit_l1, 7),
        (models.intensity_ols, 8),
        (models.model_fit_statistics, 3),
        (models.marginal_effects, 7),
        (models.activation_scores, 0),
        (models.activation_model_auc, 1),
        (models.activation_logit_country_effects, 7),
        (models.intensity_ols_country_effects, 7),
        (models.country_models_with_fallback, 0),
        (models.activation_logit_backtest, 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_panel_produces_no_estimates(spark, tmp_path, job, n_rows):
    result_df = job(spark, write_input(tmp_path, "analysis_panel", []))
    estimates = result_df.select(
        *(name for name, dtype in result_df.dtypes if dtype == "double")
    ).collect()
    assert len(estimates) == n_rows and all(
        value is None for row in estimates for value in row
    )
