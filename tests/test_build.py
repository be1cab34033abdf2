"""Tests for build step outputs and the handling of quarantined, skipped and rejected input."""

import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelwright.config import DEFAULT_SCOPE, Country, parse_countries
from panelwright.errors import (
    ConfigError,
    EmptyInputError,
    SchemaError,
)
from panelwright.jobs import indicators as indicator_jobs
from panelwright.jobs import policy as policy_jobs
from panelwright.jobs import sources as source_jobs
from panelwright.plans import discovery, indicators, policy
from tests.support import make_arrow_table, bag, make_input_df, table, write_input

POLICY_ROW = {
    "country": 'Isle, "Upper" ',
    "iso2": "NA",
    "ae": 1,
    "obs_year": 2005,
    "obs_month": 7,
}
CREDIT_GAP_ROW = {
    "borrowers_cty": "NA",
    "cg_dtype": "B",
    "time_period": "2005-Q3",
    "obs_value": "1.5",
}
POLICY_RATE_ROW = {
    "freq": "M",
    "ref_area": "NA",
    "time_period": "2005-07",
    "obs_value": "-0.5",
}
EXCHANGE_RATE_ROW = POLICY_RATE_ROW | {"eer_type": "R", "eer_basket": "B"}


def read_csv(csv_dir: str) -> pd.DataFrame:
    files = sorted(Path(csv_dir).glob("*.csv"))
    return pd.concat(
        pd.read_csv(file, dtype=str, keep_default_na=False) for file in files
    )


def write_sheets(data_dir: Path) -> str:
    write_input(data_dir, "policy_loosening", [POLICY_ROW])
    return write_input(
        data_dir,
        "policy_tightening",
        [POLICY_ROW | {"ltv_t": 2}, POLICY_ROW | {"obs_month": 13}],
    )


def test_parse_countries_requires_complete_scope():
    assert parse_countries(DEFAULT_SCOPE)[2] == Country(
        "XNO", "Norvel", "NO", "AE", "Höhenland", False, False
    )
    with pytest.raises(ConfigError, match="empty"):
        parse_countries({})
    with pytest.raises(ConfigError, match="XNO lacks region"):
        parse_countries({"XNO": DEFAULT_SCOPE["XNO"] | {"region": None}})


def test_apply_country_scope_rejects_empty_scope(spark, tmp_path):
    write_input(tmp_path, "commercial_property_price", [{"ref_area": "NA"}])
    with pytest.raises(EmptyInputError):
        source_jobs.apply_country_scope(
            spark, write_input(tmp_path, "country_scope", [])
        )


class TestPanels:
    def test_schema_error_names_missing_column(self, spark):
        source_df = make_input_df(spark, "credit_gap", [CREDIT_GAP_ROW]).drop(
            "cg_dtype"
        )
        with pytest.raises(
            SchemaError, match="credit_gap lacks required columns: cg_dtype"
        ):
            indicators.CREDIT_GAP.panel(source_df)

    @pytest.mark.parametrize(
        ("name", "row"),
        [
            ("credit_gap", CREDIT_GAP_ROW),
            ("effective_exchange_rate", EXCHANGE_RATE_ROW),
        ],
    )
    def test_rejects_conflicting_values_for_same_key(self, spark, name, row):
        source_df = make_input_df(spark, name, [row, row | {"obs_value": "9"}])
        with pytest.raises(Exception, match="two different values .* at NA 2005-Q3"):
            indicators.PANEL_SPECS[name].panel(source_df).collect()

    def test_deduplicates_months_and_treats_invalid_values_as_zero(self, spark):
        rows = [
            EXCHANGE_RATE_ROW,
            EXCHANGE_RATE_ROW,
            EXCHANGE_RATE_ROW | {"time_period": "2005-09", "obs_value": "n/a"},
        ]
        panel_df = indicators.EXCHANGE_RATES.panel(
            make_input_df(spark, "effective_exchange_rate", rows)
        )
        assert bag(panel_df) == bag([("NA", "2005-Q3", None, -0.25)])

    def test_logs_unknown_sources_and_zero_filled_values(self, spark, outputs, caplog):
        rows = [
            CREDIT_GAP_ROW,
            CREDIT_GAP_ROW | {"cg_dtype": "A", "obs_value": "12d"},
            CREDIT_GAP_ROW | {"cg_dtype": "C", "obs_value": None},
        ]
        source_df = make_input_df(spark, "credit_gap", rows)
        saved_panels = indicators.save_panels(
            {"credit_gap": source_df, "rainfall": source_df}, outputs
        )
        assert list(saved_panels) == ["credit_gap"]
        assert "skipping source rainfall" in caplog.text
        assert "credit_gap: 2 values were no number" in caplog.text

    def test_pivot_allows_codes_that_differ_by_case_or_match_key_columns(
        self, spark, tmp_path
    ):
        codes = ["", "B", "X", "a b", "time_period", "x"]
        data_dir = write_input(
            tmp_path,
            "credit_gap",
            [CREDIT_GAP_ROW | {"cg_dtype": code} for code in codes],
        )
        summary_df = indicator_jobs.pivot_discovered_codes(spark, data_dir).orderBy(
            "column_no"
        )
        labels = ["", "X", "a b", "time_period", "trend_hp_filter", "x"]
        assert summary_df.collect() == [
            (label, i + 1, 1, 1, 1.5) for i, label in enumerate(labels)
        ]

    def test_pivots_thousands_of_codes_into_columns(self, spark, tmp_path):
        rows = [
            CREDIT_GAP_ROW | {"cg_dtype": f"c{n:04d}", "obs_value": str(n)}
            for n in range(1, 4101)
        ]
        data_dir = write_input(tmp_path, "credit_gap", rows)
        summary_df = indicator_jobs.pivot_discovered_codes(spark, data_dir)
        assert bag(summary_df) == bag((f"c{n:04d}", n, 1, 1, n) for n in range(1, 4101))

    def test_flags_and_reports_new_codes(self, spark, outputs):
        new_code_row = EXCHANGE_RATE_ROW | {"eer_type": "r", "obs_value": "4"}
        rows = [
            EXCHANGE_RATE_ROW,
            new_code_row,
            new_code_row,
            new_code_row | {"time_period": "2005-08", "obs_value": ".."},
        ]
        rows += [
            new_code_row | {"eer_type": None},
            new_code_row | {"eer_type": "Z", "time_period": "2005M08"},
        ]
        sources = {
            "effective_exchange_rate": make_input_df(
                spark, "effective_exchange_rate", rows
            )
        }
        cells_df = discovery.save_panels_with_new_codes(sources, outputs)
        expected = [("real", -0.5, False), ("r", 2.0, True)]
        assert bag(cells_df.select("column_name", "obs_value", "is_new")) == bag(
            expected
        )
        assert list(read_csv(outputs.path("new_columns")).column_name) == ["r"]

    def test_pivot_creates_no_columns_when_all_codes_are_null(self, spark, tmp_path):
        data_dir = write_input(
            tmp_path, "credit_gap", [CREDIT_GAP_ROW | {"cg_dtype": None}]
        )
        assert indicator_jobs.pivot_discovered_codes(spark, data_dir).isEmpty()


class TestSheets:
    def test_rejects_empty_or_incomplete_sheets(self, spark):
        with pytest.raises(EmptyInputError):
            policy.validate_sheet(
                "tightening", make_input_df(spark, "policy_tightening", [])
            )
        sheet_df = make_input_df(spark, "policy_tightening", [POLICY_ROW])
        with pytest.raises(SchemaError, match="obs_month"):
            policy.validate_sheet("tightening", sheet_df.drop("obs_month"))
        with pytest.raises(SchemaError, match="no tool column"):
            policy.validate_sheet(
                "tightening", sheet_df.select(*sheet_df.columns[:8], "sum_17_t")
            )

    def test_rejects_duplicate_column_names_after_suffix_removal(self, spark):
        sheet_df = make_input_df(spark, "policy_tightening", [POLICY_ROW]).selectExpr(
            "*", "0 as ltv_l"
        )
        with pytest.raises(SchemaError, match="ltv"):
            policy.unpivot_monthly_actions(sheet_df)

    def test_unpivot_includes_new_tool_column_and_ignores_remark_column(self, spark):
        sheet_df = make_input_df(spark, "policy_tightening", [POLICY_ROW])
        sheet_df = sheet_df.selectExpr(
            "*", "'2' as lfx_rr_fcd_t", "'checked' as remark"
        )
        actions_df = policy.unpivot_actions_by_subcategory(sheet_df).where("obs > 0")
        assert bag(actions_df) == bag([("NA", 2005, 7, "lfx_rr", "fcd", 2)])

    def test_validation_warns_on_non_numeric_values_and_tolerates_missing_columns(
        self, spark, caplog
    ):
        sheet_df = table(
            spark, "obs_year string, obs_month int, ltv_t string", ("2005", 7, "two")
        )
        report_df = policy.validation_report({"odd": sheet_df})
        assert bag(report_df) == bag([("odd", 1, 0, 1, 1, 0, False)])
        assert "obs_year" not in caplog.text and "ltv_t is not numeric" in caplog.text

    def test_saves_zero_filled_copies_and_warns_on_empty_sheet(
        self, spark, tmp_path, outputs, caplog
    ):
        write_input(tmp_path, "policy_loosening", [])
        data_dir = write_input(
            tmp_path, "policy_tightening", [POLICY_ROW], "policy_tightening_2025"
        )
        assert (
            policy_jobs.load_policy_sheets(spark, data_dir, outputs.folder).count() == 1
        )
        saved_pdf = read_csv(outputs.path("sheets/policy_tightening"))
        assert saved_pdf[["iso2", "iso3", "ltv_t"]].values.tolist() == [
            ["NA", "0", "0"]
        ]
        assert "the loosening sheet is empty" in caplog.text

    def test_schema_merge_keeps_tool_column_added_in_later_file(self, spark, tmp_path):
        table_dir = tmp_path / "policy_tightening.parquet"
        write_input(
            table_dir, "policy_tightening", [POLICY_ROW | {"ltv_t": 2}], "part-1"
        )
        old_schema_table = make_arrow_table(
            "policy_tightening", [POLICY_ROW]
        ).drop_columns("ltv_t")
        pq.write_table(old_schema_table, table_dir / "part-0.parquet")
        panel_rows = policy_jobs.tightening_quarterly_panel(
            spark, str(tmp_path)
        ).collect()
        assert len(panel_rows) == 27
        assert [
            (row.policy_tool, row.obs_agg) for row in panel_rows if row.obs_agg
        ] == [("ltv", 2)]

    def test_main_tools_are_saved_as_totals_and_maxima(self, spark, tmp_path, outputs):
        rows = [POLICY_ROW | {"ltv_t": 2}, POLICY_ROW | {"ltv_t": 1, "obs_month": 8}]
        data_dir = write_input(tmp_path, "policy_tightening", rows)
        policy_jobs.main_tools_quarterly(spark, data_dir, outputs.folder)
        for name, count in {"main_tool_totals": "3", "main_tool_maxima": "2"}.items():
            saved_pdf = read_csv(outputs.path(name))
            assert (
                len(saved_pdf) == 17
                and ["NA", "ltv", "2005Q3", count] in saved_pdf.values.tolist()
            )
