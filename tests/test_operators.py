"""Tests for the generic operators on small DataFrames with edge-case rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panelwright.errors import ConfigError, EmptyInputError, SchemaError
from panelwright.operators import (
    columns,
    filters,
    lookup,
    moments,
    quality,
    reshape,
    roc,
)
from panelwright.operators.distributions import compute_histograms
from panelwright.operators.merge import union_tables, merge_by_join_types, merge_panels
from panelwright.operators.ordering import add_running_totals
from panelwright.operators.screening import check_collinearity, check_separation
from tests import brute_force
from tests.support import assert_close, bag, table

LONG_FORMAT_SCHEMA = "key string, code string, value double"


class TestColumns:
    def test_require_columns_lists_all_missing_columns(self, spark):
        with pytest.raises(SchemaError, match="prices lacks required columns: b, c"):
            columns.require_columns(table(spark, "a int"), ["a", "b", "c"], "prices")

    def test_select_existing_uses_requested_order_and_logs_missing_columns(
        self, spark, caplog
    ):
        selected_df = columns.select_existing(
            table(spark, "a int, b int"), ["b", "gone", "a"]
        )
        assert selected_df.columns == ["b", "a"] and "gone" in caplog.text

    def test_rename_existing_is_simultaneous_and_ignores_missing_columns(self, spark):
        renamed_df = columns.rename_existing(
            table(spark, "a int, b int"), {"a": "b", "b": "a", "x": "y"}
        )
        assert renamed_df.columns == ["b", "a"]

    def test_strip_suffixes_removes_only_suffixes_and_rejects_collisions(self, spark):
        stripped_df = columns.strip_suffixes(
            table(spark, "my_tax_t int, lfx_l int"), ["_t", "_l"]
        )
        assert stripped_df.columns == ["my_tax", "lfx"]
        with pytest.raises(SchemaError, match="ltv"):
            columns.strip_suffixes(table(spark, "ltv_t int, ltv_l int"), ["_t", "_l"])

    def test_affix_value_columns_skips_key_columns(self, spark):
        renamed_df = columns.affix_value_columns(
            table(spark, "key string, v int"), ["key"], "gap_", "_banks"
        )
        assert renamed_df.columns == ["key", "gap_v_banks"]

    def test_cast_to_schema_truncates_decimals_and_nulls_invalid_values(self, spark):
        df = table(
            spark, "n string, code int", ("2.9", 628), ("x", None), ("1e20", 771)
        )
        cast_df = columns.cast_to_schema(
            df, StructType.fromDDL("n int, code string, absent int")
        )
        assert bag(cast_df) == bag([(2, "628"), (None, None), (None, "771")])

    def test_fills_nulls_with_zero_in_numeric_and_string_columns(self, spark):
        df = table(spark, "n int, text string", (None, None), (3, "NA"))
        assert bag(columns.fill_nulls_with_zero(df)) == bag([(0, "0"), (3, "NA")])


class TestReshape:
    def test_pivot_deduplicates_and_keeps_keys_with_unmapped_codes(self, spark):
        df = table(
            spark,
            LONG_FORMAT_SCHEMA,
            ("k", "A", 1.0),
            ("k", "A", 1.0),
            ("m", "X", 2.0),
            ("n", None, 3.0),
        )
        wide_df = reshape.strict_pivot(
            df, ["key"], "code", "value", {"A": "a", "B": "b"}
        )
        assert bag(wide_df) == bag(
            [("k", 1.0, None), ("m", None, None), ("n", None, None)]
        )

    def test_pivot_raises_on_conflicting_values(self, spark):
        df = table(spark, LONG_FORMAT_SCHEMA, ("k", "A", 1.0), ("k", "A", 2.0))
        with pytest.raises(
            PySparkException, match="two different values for code=A at k"
        ):
            reshape.strict_pivot(df, ["key"], "code", "value").collect()

    def test_pivot_sorts_inferred_columns_and_handles_special_characters(self, spark):
        codes = ["b.1", "Z", "it's `x`", "é"]
        df = table(spark, LONG_FORMAT_SCHEMA, *(("k", code, 1.0) for code in codes))
        wide_df = reshape.strict_pivot(df, ["key"], "code", "value")
        assert wide_df.columns == ["key", *sorted(codes)]

    def test_melt_keeps_null_values(self, spark):
        wide_df = table(spark, "key string, a int, b int", ("k", 1, None))
        long_df = reshape.melt(wide_df, ["key"], ["a", "b"], "tool", "n")
        assert bag(long_df) == bag([("k", "a", 1), ("k", "b", None)])

    def test_one_hot_drops_the_first_level(self, spark):
        df = table(
            spark, "id int, period string", (1, "b"), (2, "a"), (3, "c"), (4, None)
        )
        encoded_df = reshape.one_hot(df, "period", "year_").drop("period")
        assert encoded_df.columns == ["id", "year_b", "year_c"]
        assert bag(encoded_df) == bag([(1, 1, 0), (2, 0, 0), (3, 0, 1), (4, 0, 0)])

    def test_one_hot_disambiguates_levels_that_differ_only_in_case(self, spark):
        df = table(spark, "period string", ("0",), ("Q",), ("q",))
        assert reshape.one_hot(df, "period", "in_").columns == [
            "period",
            "in_Q",
            "in_q_",
        ]


class TestFilters:
    PERIODS = (
        "1989-Q4",
        "1990-Q1",
        "1990-Q4",
        "1991-Q1",
        "2000",
        "2023-Q4",
        "2024-Q1",
        None,
    )

    @pytest.mark.parametrize(
        ("first", "last", "comparison", "kept"),
        [
            (
                "1990Q1",
                "2023Q4",
                "calendar",
                {"1990-Q1", "1990-Q4", "1991-Q1", "2023-Q4"},
            ),
            ("1990Q1", "2023Q4", "text", {"1991-Q1", "2000", "2023-Q4"}),
            (None, "1990-Q1", "calendar", {"1989-Q4", "1990-Q1"}),
            ("2023-Q4", None, "text", {"2023-Q4", "2024-Q1"}),
        ],
    )
    def test_period_range(self, spark, first, last, comparison, kept):
        df = table(spark, "period string", *((period,) for period in self.PERIODS))
        filtered_df = df.where(
            filters.in_period_range("period", first, last, comparison)
        )
        assert {row.period for row in filtered_df.collect()} == kept

    def test_calendar_bound_must_be_a_quarter(self, spark):
        with pytest.raises(ConfigError):
            filters.in_period_range("period", "1990", None)

    def test_missing_ratio_threshold_is_inclusive(self, spark):
        schema = ", ".join(f"c{i} int" for i in range(10))
        df = table(spark, schema, (None,) * 3 + (3,) * 7, (None,) * 4 + (4,) * 6)
        assert [
            row.c9 for row in df.where(filters.within_missing_ratio(df, 0.3)).collect()
        ] == [3]


class TestMerge:
    @pytest.mark.parametrize("how", ["outer", "inner", "left", "right"])
    @pytest.mark.parametrize("clean", [True, False], ids=["clean keys", "null keys"])
    def test_merge_matches_chained_pandas_merges(self, spark, how, clean):
        extra_key = "v" if clean else None
        keys = {
            "a": ["x", "y", extra_key],
            "b": ["y", "z", extra_key],
            "c": ["x", "y", "z", "w"],
        }
        merged_pdf, *other_pdfs = (
            pd.DataFrame({"key": panel_keys, f"{name}_v": range(len(panel_keys))})
            for name, panel_keys in keys.items()
        )
        for other_pdf in other_pdfs:
            merged_pdf = merged_pdf.merge(other_pdf, on="key", how=how)
        expected = (
            merged_pdf.astype(object)
            .where(merged_pdf.notna(), None)
            .itertuples(index=False)
        )
        panels = {
            name: table(spark, "v int, key string", *enumerate(keys[name]))
            for name in keys
        }
        assert bag(merge_panels(panels, ["key"], how, clean)) == bag(expected)

    def test_duplicate_join_keys_multiply_rows(self, spark):
        duplicate_keys_df = table(spark, "key string, v int", ("k", 1), ("k", 2))
        assert (
            merge_panels(
                {"a": duplicate_keys_df, "b": duplicate_keys_df}, ["key"]
            ).count()
            == 4
        )

    def test_skips_and_logs_panels_without_rows_or_join_keys(self, spark, caplog):
        panels = {
            "empty": table(spark, "key string, v int"),
            "keyless": table(spark, "v int", (1,)),
            "good": table(spark, "key string, v int", ("k", 1)),
        }
        merged_df = merge_panels(panels, ["key"], "inner")
        assert [row.asDict() for row in merged_df.collect()] == [
            {"key": "k", "empty_v": None, "good_v": 1}
        ]
        assert "empty" in caplog.text and "keyless" in caplog.text

    def test_merge_by_join_types_validates_panels_once(self, spark, caplog):
        rows_by_panel = {"a": [("x", 1)], "empty": [], "b": [("y", 2)]}
        panels = {
            name: table(spark, "key string, v int", *rows)
            for name, rows in rows_by_panel.items()
        }
        merged_dfs = merge_by_join_types(panels, ["key"], ["left", "right"])
        assert bag(merged_dfs["left"]) == bag([("x", 1, None, None)])
        assert bag(merged_dfs["right"]) == bag([("y", None, None, 2)])
        assert caplog.text.count("it is empty") == 1

    def test_keeps_first_column_on_name_collision(self, spark):
        panels = {
            "a": table(spark, "key string, b_c int", ("k", 1)),
            "a_b": table(spark, "key string, c int", ("k", 2)),
        }
        assert bag(merge_panels(panels, ["key"])) == bag([("k", 1)])

    def test_merge_raises_on_empty_input_or_no_join_keys(self, spark):
        with pytest.raises(EmptyInputError):
            merge_panels({}, ["key"])
        with pytest.raises(EmptyInputError):
            merge_panels({"a": table(spark, "key string")}, ["key"])
        with pytest.raises(ConfigError):
            merge_panels({"a": table(spark, "key string", ("k",))}, [])

    def test_union_aligns_columns_by_name(self, spark):
        union_df = union_tables(
            [table(spark, "a int, b int", (1, 2)), table(spark, "c int, a int", (3, 4))]
        )
        assert bag(union_df) == bag([(1, 2, None), (4, None, 3)])


class TestLookup:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_above_broadcast_limit_matches_plain_join(
        self, spark, monkeypatch, how
    ):
        monkeypatch.setattr(lookup, "HOT_KEYS", 2)
        monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
        keys = [7] * 40 + [None] * 30 + list(range(50))
        fact_df = table(
            spark, "key int, n int", *((key, i % 3) for i, key in enumerate(keys))
        )
        lookup_df = table(
            spark, "key int, name string", *((k, "x") for k in [7, None, *range(30)])
        )
        for limit in (200, 0):
            joined_df = lookup.lookup_join(
                fact_df, lookup_df, ["key"], how, max_broadcast_bytes=limit
            )
            assert bag(joined_df) == bag(fact_df.join(lookup_df, "key", how))

    def test_measured_size_includes_string_bytes(self, spark):
        assert lookup.measured_bytes(table(spark, "a string", ("é" * 500,))) >= 1000
        assert lookup.measured_bytes(table(spark, "a string")) == 0


@pytest.mark.usefixtures("many_partitions")
class TestOrder:
    @pytest.fixture
    def scored(self):
        rng = np.random.default_rng(1)
        score = np.where(rng.random(3000) < 1 / 3, 0.5, rng.normal(size=3000).round(2))
        active = rng.random(3000) < 1 / (1 + np.exp(-score))
        group = rng.choice(["hot", "cold", "rare"], 3000, p=[0.8, 0.19, 0.01])
        counts = {"n_active": active * 1, "n_inactive": 1 - active}
        return pd.DataFrame({"group": group, "score": score, **counts})

    def test_running_totals_accumulate_across_partitions(self, spark):
        df = spark.range(1000).selectExpr("nullif(id % 3, 0) as group", "id")
        totals_pdf = add_running_totals(df, ["group"], [-col("id")], ["id"]).toPandas()
        sorted_pdf = totals_pdf.sort_values("id", ascending=False).fillna({"group": 0})
        assert len(sorted_pdf) == 1000
        assert list(sorted_pdf.running_id) == list(
            sorted_pdf.groupby("group").id.cumsum()
        )
        assert list(sorted_pdf.total_id) == list(
            sorted_pdf.groupby("group").id.transform("sum")
        )

    def test_auc_and_roc_curve_with_skewed_groups_and_scores(self, spark, scored):
        counts_df = spark.createDataFrame(scored)
        points_pdf = (
            roc.roc_points(counts_df, ["group"]).toPandas().sort_values("point_no")
        )
        for group, _, _, auc in roc.exact_auc(counts_df, ["group"]).collect():
            group_pdf = scored[scored.group == group]
            curve_pdf = points_pdf[points_pdf.group == group]
            assert_close(auc, brute_force.auc(group_pdf.n_active, group_pdf.score))
            assert_close(auc, np.trapezoid([0, *curve_pdf.tpr], [0, *curve_pdf.fpr]))
            assert list(curve_pdf.point_no) == list(
                range(1, group_pdf.score.nunique() + 1)
            )

    def test_approx_auc_stays_within_error_bound_with_ties(self, spark, scored):
        df = (
            spark.createDataFrame(scored)
            .repartition(5)
            .selectExpr("*", "double(null) as gone")
        )
        estimates_df = roc.approx_auc(df, ["score", "gone"], col("n_active") > 0, 0.02)
        null_estimate, score_estimate = estimates_df.orderBy("variable").collect()
        assert score_estimate.auc == pytest.approx(
            brute_force.auc(scored.n_active, scored.score), abs=0.02
        )
        assert tuple(null_estimate) == ("gone", 0, 0, None)

    def test_auc_is_null_for_single_class(self, spark):
        counts_df = table(
            spark,
            "score double, n_active int, n_inactive int",
            (0.0, 2, 0),
            (-0.0, 1, 0),
        )
        assert bag(roc.exact_auc(counts_df)) == bag([(3, 0, None)])
        assert bag(roc.roc_points(counts_df)) == bag([(1, 0.0, 3, 0, 1.0, None)])

    def test_tied_rows_are_assigned_to_same_band(self, spark):
        df = table(spark, "key string", *[(None,)] * 5, *[("a",)] * 4, ("b",))
        bands_df = quality.summarize_missing_by_band(df, ["key"], 10)
        assert bag(bands_df) == bag(
            [(0, "key", 5, 5), (5, "key", 4, 0), (9, "key", 1, 0)]
        )


class TestStatistics:
    def test_constant_column_standardizes_to_zero(self, spark):
        df = table(
            spark, "x double, flat double", (1, 0.1), (3, 0.1), (None, 0.1)
        ).repartition(3)
        scaled_df = moments.standardize(
            df, moments.compute_column_scales(df, df.columns)
        )
        assert bag(scaled_df) == bag([(-1, 0), (1, 0), (None, 0)])
        assert moments.find_outliers(df, [], ["flat"], 0).isEmpty()

    @pytest.mark.parametrize(
        "disjoint", [False, True], ids=["complete rows", "no complete row"]
    )
    def test_correlations_use_pairwise_complete_rows(self, spark, disjoint):
        rng = np.random.default_rng(2)
        pdf = pd.DataFrame(rng.normal(size=(200, 3)), columns=["a", "b", "c"])
        pdf = pdf.assign(far=pdf.a + pdf.b + 1e7, flat=0.1)
        pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
        if disjoint:
            pdf["c"] = pdf.c.where(pdf.b.isna())
        df = columns.nan_to_null(spark.createDataFrame(pdf))
        pairs = moments.correlations(df, df.columns).collect()
        assert len(pairs) == 10
        for later_col, earlier_col, n_pairs, correlation in pairs:
            complete_pdf = pdf[[later_col, earlier_col]].dropna()
            assert n_pairs == len(complete_pdf)
            if later_col == "flat" or complete_pdf.empty:
                assert correlation is None
            else:
                assert_close(correlation, complete_pdf.corr().iloc[0, 1])

    def test_correlations_with_empty_input_or_single_column(self, spark):
        empty_df = table(spark, "a double, b double")
        assert bag(moments.correlations(empty_df, ["a", "b"])) == bag(
            [("b", "a", 0, None)]
        )
        assert moments.correlations(table(spark, "a double", (1,)), ["a"]).isEmpty()

    def test_collinearity_check_compares_against_already_dropped_variables(self):
        correlations = {("b", "a"): 0.9, ("c", "a"): 0.8, ("c", "b"): -0.85}
        correlations |= {("d", "a"): 0.8, ("d", "b"): -0.8, ("d", "c"): None}
        results = check_collinearity("abcd", correlations, 0.8)
        assert [(result.closest_earlier, result.kept) for result in results] == [
            (None, True),
            ("a", False),
            ("b", False),
            ("a", True),
        ]

    def test_ranges_sharing_an_endpoint_are_not_flagged_as_separation(self, spark):
        df = table(
            spark,
            "y double, touch double, apart double",
            (0, 1, 1),
            (1, 1, 2),
            (2, 0, 0),
        )
        result_df = check_separation(df, ["touch", "apart"], "y").select(
            "variable", "kept"
        )
        assert bag(result_df) == bag([("touch", True), ("apart", False)])

    def test_histograms_include_upper_edge_and_expand_zero_width_range(self, spark):
        df = table(
            spark, "y double, x double", (0, 0), (0, 4), (0, None), (1, 7), (2, 9)
        )
        bins_df = compute_histograms(df, ["x"], "y", 2).drop("variable")
        assert bag(bins_df) == bag(
            [(0, 0, 0, 2, 1, 0.25), (0, 1, 2, 4, 1, 0.25)]
            + [(1, 0, 6.5, 7, 0, 0), (1, 1, 7, 7.5, 1, 2)]
        )

    def test_quality_reports_handle_empty_table(self, spark):
        empty_df = table(spark, "entity string, x double")
        assert bag(quality.summarize_missing(empty_df)) == bag(
            [("entity", 0, 0, None, 1), ("x", 0, 0, None, 2)]
        )
        assert bag(quality.compute_panel_shape(empty_df, "entity", "period")) == bag(
            [(0, 2, None, None, 0, 0, 0)]
        )
