"""Estimator tests on simulated data: edge cases, failures, and fits distributed across tasks."""

import math
import subprocess
import sys
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, expr

from panelwright.errors import ConvergenceError
from panelwright.models import blocks, cells, grouped, likelihood, newton, two_way
from panelwright.models.blocks import Block, local_total
from panelwright.models.cells import collapse
from panelwright.models.estimators import (
    Design,
    fit_l1_logit,
    fit_least_squares,
    fit_logit,
    fit_negative_binomial,
)
from panelwright.models.inference import compute_p_values
from panelwright.models.pooled import pooled
from panelwright.models.two_way import two_way_least_squares, two_way_logit
from tests import brute_force as dense
from tests.support import assert_close

X = ["a", "b"]


def simulate_panel(n=600, seed=0, level=0.0):
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame(rng.normal(size=(n, 2)), columns=X)
    rows = (rows - rows.mean()) / rows.std(ddof=0)
    period = rng.integers(4, size=n)
    country = rng.integers(1, 25, size=n)
    country[rng.random(n) < 1 / 3] = 0
    eta = 0.8 * rows.a - 0.4 * rows.b + 0.2 * period - 0.04 * country
    return rows.assign(
        period=[f"p{p}" for p in period],
        country_code=[f"c{c}" for c in country],
        active=(rng.random(n) < 1 / (1 + np.exp(-eta))) * 1.0,
        y=rng.poisson(np.exp(eta + level) * rng.gamma(2, 0.5, n)) * 1.0,
    )


def build_design(rows, regressors=X, copies=1.0):
    level_codes, levels = pd.factorize(rows.period, sort=True)
    n = np.ones(len(rows)) * copies
    block = Block.of(
        [0 * n, level_codes, n, n * rows.active, rows.y, *rows[regressors].T.to_numpy()]
    )
    aggregate = partial(local_total, block.pieces(len(rows) // 5 + 1))
    return Design.of(aggregate, 1, len(levels), len(regressors))


def assert_same_fit(fit, expected):
    assert fit.unique[0]
    assert_close(fit.estimates().coef[0], expected.coef, 1e-6)
    assert_close(fit.estimates().std_error[0], expected.std_error, 1e-6)
    assert_close(fit.log_likelihood[0], expected.log_likelihood)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize(
    ("estimator", "textbook", "outcome"),
    [
        (fit_logit, dense.logit, "active"),
        (fit_l1_logit, dense.l1_logit, "active"),
        (fit_negative_binomial, dense.negative_binomial, "y"),
        (fit_least_squares, dense.least_squares, "y"),
    ],
)
def test_all_terms_match_dense_reference(estimator, textbook, outcome, seed):
    rows = simulate_panel(seed=seed)
    expected = textbook(dense.matrix(rows, X, "period"), rows[outcome])
    assert_same_fit(estimator(build_design(rows)), expected)


@pytest.mark.parametrize(
    ("estimator", "limit"),
    [
        (fit_logit, fit_logit),
        (fit_l1_logit, fit_logit),
        (fit_negative_binomial, fit_negative_binomial),
        (fit_least_squares, fit_least_squares),
    ],
)
def test_converges_on_trillion_rows_with_tiny_first_period(estimator, limit):
    rows = simulate_panel(1000)
    all_rows = pd.concat(
        [rows, rows.head(2).assign(period="a", active=[0.0, 1.0], y=[0.0, 1.0])]
    )
    fit = estimator(
        build_design(all_rows, copies=np.where(all_rows.period == "a", 1, 1e9))
    )
    assert fit.unique[0]
    assert_close(fit.slopes, limit(build_design(rows)).slopes, 1e-6)


class TestLogit:
    def test_complete_separation_converges_only_with_l1_penalty(self):
        rows = simulate_panel().assign(active=lambda r: (r.a + r.b > 0) * 1.0)
        assert not fit_logit(build_design(rows)).converged[0]
        expected = dense.l1_logit(dense.matrix(rows, X, "period"), rows.active)
        assert_same_fit(fit_l1_logit(build_design(rows)), expected)

    def test_detects_quasi_complete_separation(self):
        rows = simulate_panel()
        rows["b"] = ((rows.index < 10) & (rows.active == 1)) * 1.0
        assert not fit_logit(build_design(rows)).converged[0]
        assert not fit_logit(
            build_design(rows.assign(b=rows.b + rows.a - 0.3))
        ).converged[0]

    def test_extreme_outlier_is_not_flagged_as_separation(self):
        rows = simulate_panel()
        rows.loc[0, ["a", "active"]] = 1e4, 1
        rows["a"] = (rows.a - rows.a.mean()) / rows.a.std()
        expected = dense.logit(dense.matrix(rows, X, "period"), rows.active)
        assert_same_fit(fit_logit(build_design(rows)), expected)

    def test_collinear_regressor_does_not_change_log_likelihood(self):
        rows = simulate_panel().assign(c=lambda r: r.a - 2 * r.b + (r.period == "p2"))
        fit = fit_logit(build_design(rows, [*X, "c"]))
        assert fit.converged[0] and not fit.unique[0]
        assert_close(fit.log_likelihood, fit_logit(build_design(rows)).log_likelihood)

    def test_l1_fit_with_identical_regressors_converges(self):
        rows = simulate_panel().assign(c=lambda r: r.a, flat=0.0)
        fit = fit_l1_logit(build_design(rows, [*X, "c", "flat"]))
        assert fit.converged[0]
        assert_close(
            fit.log_likelihood, fit_l1_logit(build_design(rows)).log_likelihood
        )

    def test_constant_outcome_periods_have_infinite_effects(self):
        rows = simulate_panel()
        rows["active"] = rows.active.mask(rows.period == "p0", 0).mask(
            rows.period == "p3", 1
        )
        fit = fit_logit(build_design(rows))
        estimation_rows = dense.drop_constant_outcome_groups(rows, "period")
        assert list(fit.effects[0, [0, 3]]) == [-math.inf, math.inf]
        assert_close(
            fit.slopes[0],
            dense.logit(
                dense.matrix(estimation_rows, X, "period"), estimation_rows.active
            ).coef[X],
        )

    def test_constant_outcome_has_no_unique_logit_or_l1_fit(self):
        design = build_design(simulate_panel().assign(active=0.0))
        assert not fit_logit(design).unique[0] and not fit_l1_logit(design).unique[0]


class TestNegativeBinomial:
    def test_large_counts(self):
        rows = simulate_panel(level=6)
        expected = dense.negative_binomial(dense.matrix(rows, X, "period"), rows.y)
        fit = fit_negative_binomial(build_design(rows))
        assert_same_fit(fit, expected)
        assert_close(fit.alpha, expected.alpha)

    def test_recovers_simulated_dispersion(self):
        fit = fit_negative_binomial(build_design(simulate_panel(n=20_000, level=1)))
        assert fit.slopes[0] == pytest.approx([0.8, -0.4], abs=0.03)
        assert 0.5 < fit.alpha[0] < 0.7

    @pytest.mark.parametrize(
        "counts",
        [
            lambda r: r.active,
            lambda r: r.y - 1,
            lambda r: 0 * r.y,
            lambda r: 0 * r.y + 2,
        ],
        ids=["underdispersed", "negative", "all zero", "constant"],
    )
    def test_invalid_or_degenerate_counts_have_no_unique_fit(self, counts):
        assert not fit_negative_binomial(
            build_design(simulate_panel().assign(y=counts))
        ).unique[0]


class TestLeastSquares:
    def test_collinear_regressors_or_too_few_rows_have_no_unique_fit(self):
        rows = simulate_panel().assign(c=lambda r: 3 * r.a + 1)
        assert not fit_least_squares(build_design(rows, [*X, "c"])).unique[0]
        assert not fit_least_squares(
            build_design(rows.head(3).assign(period="p"))
        ).unique[0]
        assert fit_least_squares(build_design(rows.head(4).assign(period="p"))).unique[
            0
        ]

    @pytest.mark.parametrize("dof", [1, 2, 7, 100, 30_000, 1_900_000, 2_100_000])
    def test_student_t_p_values(self, dof):
        t_values = np.array([0, 1e-3, 0.5, -1.7, 1.74, 1.8, 3, 6.5, 40])
        expected = [dense.student_p_value(t, dof) for t in t_values]
        assert_close(np.log(compute_p_values(t_values, dof)), np.log(expected))


def test_task_code_unpickles_without_package_installed():
    pickled = cloudpickle.dumps(
        [
            grouped._fit_in_task,
            grouped._fit_and_report,
            two_way._compute_derivatives,
            fit_l1_logit,
        ]
    )
    script = "import pickle, sys; sys.modules['panelwright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, check=True, timeout=120
    )


class TestAcrossTasks:
    """A low per-task cell limit splits the skewed country and exercises multi-stage aggregation."""

    @pytest.fixture(autouse=True)
    def small_tasks(self, monkeypatch):
        monkeypatch.setattr(cells, "MAX_TASK_CELLS", 100)
        monkeypatch.setattr(grouped, "LARGE_GROUPS_PER_FIT", 1)

    @staticmethod
    def cells_of(spark, rows, regressors=X, level="period"):
        df = spark.createDataFrame(rows)
        return collapse(
            df, regressors, col("active") > 0, col("y"), level, ["country_code"]
        )

    def test_multi_stage_aggregation_with_duplicate_rows(self, spark, monkeypatch):
        monkeypatch.setattr(blocks, "MAX_PARTIAL_SUMS", 2)
        rows = pd.concat([simulate_panel()] * 2)
        with self.cells_of(spark, rows) as collapsed, pooled(collapsed, X) as sample:
            assert (collapsed.n_cells, collapsed.n_tasks) == (600, 6)
            fit = sample.fit(fit_least_squares).fit
        assert_same_fit(
            fit, dense.least_squares(dense.matrix(rows, X, "period"), rows.y)
        )

    def test_fit_succeeds_after_cache_is_cleared(self, spark):
        rows = simulate_panel()
        with self.cells_of(spark, rows) as collapsed, pooled(collapsed, X) as sample:
            spark.catalog.clearCache()
            fit = sample.fit(fit_least_squares).fit
        assert_same_fit(
            fit, dense.least_squares(dense.matrix(rows, X, "period"), rows.y)
        )

    def test_fits_large_and_small_groups_with_fallback(self, spark):
        countries = {
            "hot": simulate_panel(400, 1),
            "hot and separated": simulate_panel(150, 2).assign(
                active=lambda r: (r.a > 0) * 1.0
            ),
            "small": simulate_panel(80, 3),
            "separated": simulate_panel(40, 4).assign(active=lambda r: (r.b > 0) * 1.0),
            "never active": simulate_panel(5, 5).assign(active=0.0),
        }
        rows = pd.concat(
            country_rows.assign(country_code=name)
            for name, country_rows in countries.items()
        )
        with self.cells_of(spark, rows, level=None) as collapsed:
            assert collapsed.large_groups("country_code") == [
                "hot",
                "hot and separated",
            ]
            models = {"activation": [fit_logit, fit_l1_logit]}
            fits = grouped.fit_by_group(collapsed, "country_code", X, models)
        fits = fits.toPandas().set_index(["country_code", "term"]).sort_index()
        assert set(fits.method["never active"]) == {"none"}
        assert fits.coef["never active"].isna().all()
        for name in list(countries)[:4]:
            method = "l1_logit" if "separated" in name else "logit"
            expected = getattr(dense, method)(
                dense.matrix(countries[name], X), countries[name].active
            )
            assert set(fits.method[name]) == {method}
            assert_close(fits.coef[name], expected.coef.sort_index(), 1e-6)

    def test_two_way_logit_iteratively_drops_constant_outcome_groups(self, spark):
        # Dropping "always" makes the outcome constant in period q; dropping q does the same to "then".
        cascade = [
            ("always", "q", 1),
            ("then", "q", 0),
            ("then", "p1", 1),
            ("c0", "q", 0),
        ]
        extra_rows = pd.DataFrame(cascade, columns=["country_code", "period", "active"])
        rows = simulate_panel()
        all_rows = pd.concat(
            [rows, extra_rows.assign(a=[1.0, -1, 1, -1], b=[1.0, -1, 1, -1], y=0.0)]
        )
        with self.cells_of(spark, all_rows) as collapsed:
            assert collapsed.large_groups("country_code") == ["c0"]
            fit = two_way_logit(collapsed, "country_code", X)
        expected = dense.logit(
            dense.matrix(rows, X, "period", "country_code"), rows.active
        )
        assert (fit.n_rows, fit.n_entities, fit.n_levels) == (600, 25, 4)
        assert_close(list(fit.slopes.values()), expected.coef[X])

    def test_large_two_way_logit_is_stable_with_tiny_last_period(self, spark):
        rows = simulate_panel()
        last_period_rows = rows.head(2).assign(
            period="zz", active=[0.0, 1.0], a=[1.0, -1], b=[1.0, -1]
        )
        copies = expr("if(period = 'zz', 1, 1000000)")
        weights = {name: col(name) * copies for name in ("n_rows", "n_active")}
        with self.cells_of(spark, pd.concat([rows, last_period_rows])) as collapsed:
            weighted = replace(collapsed, frame=collapsed.frame.withColumns(weights))
            fit = two_way_logit(weighted, "country_code", X)
        estimation_rows = dense.drop_constant_outcome_groups(rows, "country_code")
        expected = dense.logit(
            dense.matrix(estimation_rows, X, "period", "country_code"),
            estimation_rows.active,
        )
        assert_close(list(fit.slopes.values()), expected.coef[X], 1e-6)

    def test_two_way_least_squares_on_disconnected_panel(self, spark):
        disconnected_rows = simulate_panel(60, 1).assign(
            period=lambda r: r.period + "x", country_code="island"
        )
        rows = pd.concat([simulate_panel(), disconnected_rows], ignore_index=True)
        rows.loc[0, "country_code"] = "single row"
        with self.cells_of(spark, rows) as collapsed:
            fit = two_way_least_squares(collapsed, "country_code", X)
        expected = dense.least_squares(
            dense.matrix(rows, X, "period", "country_code"), rows.y
        )
        assert_close(list(fit.slopes.values()), expected.coef[X])
        assert_close(fit.r_squared, 1 - (rows.y - expected.fitted).var() / rows.y.var())

    def test_country_effects_absorb_time_invariant_regressor(self, spark):
        rows = simulate_panel().assign(
            b=lambda r: r.country_code.str[1:].astype(float) ** 0.5
        )
        with self.cells_of(spark, rows) as collapsed:
            fit = two_way_least_squares(collapsed, "country_code", X)
        assert np.isnan(list(fit.slopes.values())).all() and 0 < fit.r_squared < 1

    def test_reaching_max_passes_raises_instead_of_falling_back(
        self, spark, monkeypatch
    ):
        separated_fit = fit_logit(
            build_design(simulate_panel().assign(active=lambda r: (r.a > 0) * 1.0))
        )
        assert not separated_fit.converged[0] and not separated_fit.exhausted[0]
        monkeypatch.setattr(newton, "MAX_PASSES", 1)
        with self.cells_of(spark, simulate_panel()) as collapsed, pooled(
            collapsed, X
        ) as sample:
            with pytest.raises(ConvergenceError, match="ran out of passes"):
                sample.fit(fit_logit, fallback=fit_l1_logit)


class TestThousandsOfPeriods:
    @pytest.fixture
    def rows(self):
        return simulate_panel(16_400).assign(
            period=[f"p{i // 4}" for i in range(16_400)]
        )

    @pytest.mark.parametrize("model", [two_way_least_squares, two_way_logit])
    def test_two_way_models_are_symmetric_in_entity_and_level(
        self, rows, monkeypatch, model
    ):
        def fit(entity, level, n_large):
            entity_codes, (level_codes, level_names) = pd.factorize(rows[entity])[
                0
            ], pd.factorize(rows[level])
            block = Block.of(
                [
                    entity_codes,
                    level_codes,
                    1 + 0 * rows.y,
                    rows.active,
                    rows.y,
                    rows.a,
                    rows.b,
                ]
            )
            blocks_context = nullcontext((partial(local_total, [block]), n_large))
            monkeypatch.setattr(two_way, "_entity_blocks", lambda *_: blocks_context)
            return model(
                SimpleNamespace(levels=level_names, n_rows=len(rows)), entity, X
            )

        wide_fit = fit("country_code", "period", 2)
        swapped_fit = fit("period", "country_code", 0)
        assert wide_fit.n_levels == swapped_fit.n_entities > 3000
        assert np.isfinite(list(wide_fit.slopes.values())).all()
        assert_close(
            *([*f.slopes.values(), f.r_squared] for f in (wide_fit, swapped_fit))
        )

    def test_two_way_least_squares_is_symmetric_on_spark(self, spark, rows):
        df, fits = spark.createDataFrame(rows), []
        for level, entity in (("period", "country_code"), ("country_code", "period")):
            with collapse(
                df, X, count=col("y"), level=level, keys=[entity]
            ) as collapsed:
                fits.append(two_way_least_squares(collapsed, entity, X))
        assert fits[0].n_levels == 4100
        assert fits[0].slopes == pytest.approx(fits[1].slopes)

    def test_l1_logit_satisfies_optimality_conditions(self, rows):
        design = build_design(rows)
        fit = fit_l1_logit(design)
        derivatives = design.evaluate(
            likelihood.logit, np.hstack([fit.slopes, fit.effects])
        )
        assert (
            fit.converged[0]
            and np.abs(derivatives.effect_score[0, 1:]).max() < 1 + 1e-6
        )
        assert_close(
            [*derivatives.slope_score[0], derivatives.effect_score.sum()],
            [1, -1, 0],
            1e-3,
        )
