"""Tests for configuration loading and the command-line interface."""

from pathlib import Path

import pandas as pd
import pytest

from panelwright import cli
from panelwright.config import DEFAULT_ANALYSIS, BuildConfig, load_config
from panelwright.errors import ConfigError
from tests.support import get_data_dir, write_input


def write_config_file(config_dir: Path, text: str) -> str:
    (config_dir / "study.toml").write_text(text)
    return str(config_dir / "study.toml")


def test_example_config_matches_defaults():
    build_config, analysis_config = load_config(
        Path(__file__).parents[1] / "examples" / "study.toml"
    )
    assert build_config == BuildConfig("data/raw", "data/built")
    assert analysis_config == DEFAULT_ANALYSIS


def test_custom_rename_overrides_only_default_with_same_target(tmp_path):
    text = "[analysis.renames]\ncredit_gap_actual = 'crg'"
    renames = load_config(write_config_file(tmp_path, text))[1].renames
    assert (
        renames["credit_gap_actual"] == "crg"
        and "credit_gap_trend_hp_filter" not in renames
    )
    assert renames["obs_bin"] == "policy_binary"


def test_warns_on_malformed_period_bound(tmp_path, caplog):
    load_config(write_config_file(tmp_path, "[analysis]\nfirst_period = '1990Q1'"))
    assert "1990Q1" in caplog.text


@pytest.mark.parametrize(
    "text",
    [
        "[bulid]",
        "[build",
        "[build]",
        "[build]\ninput_dir = 'in'\nsheet = 'easing'",
        "[analysis]\nmax_missing = 0.3",
        "[analysis]\nmax_missing_ratio = 30",
        "[analysis]\nindicators = ['crg', 'crg']",
    ],
)
def test_rejects_invalid_config(tmp_path, text):
    with pytest.raises(ConfigError):
        load_config(write_config_file(tmp_path, text))


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.JOBS) and all(line.endswith(".") for line in lines)


def test_analyze_command_reads_build_output(spark, tmp_path, capsys):
    text = f"""
        [build]
        input_dir = "{get_data_dir("sf0.001")}"
        output_dir = "{tmp_path}/built"
        sheet = "loosening"
        [analysis]
        indicators = ["cbpol", "effective_exchange_rate_nominal"]
    """
    config_path = write_config_file(tmp_path, text)
    assert cli.main(["build", config_path]) == 0
    dataset_path = f"{tmp_path}/built/final_dataset"
    results_dir = f"{tmp_path}/results"
    assert (
        cli.main(
            ["analyze", dataset_path, "--output", results_dir, "--config", config_path]
        )
        == 0
    )
    effects_pdf = pd.read_parquet(f"{results_dir}/figures/effects")
    assert sorted(effects_pdf.term) == ["cbpol", "effective_exchange_rate_nominal"]
    assert "marginal_effect" in capsys.readouterr().out


def test_run_command_saves_job_result(spark, tmp_path):
    args = ["--data", get_data_dir("sf0.001"), "--output", str(tmp_path)]
    assert cli.main(["run", "panel_summary", *args]) == 0
    assert pd.read_parquet(tmp_path / "results" / "panel_summary").is_valid.all()


def test_stream_command_processes_available_files(spark, tmp_path, capsys):
    row = {"freq": "Q", "ref_area": "NA", "time_period": "2005-Q3", "obs_value": "41.5"}
    landing_dir = write_input(tmp_path / "landing", "commercial_property_price", [row])
    args = ["--landing", landing_dir, "--output", str(tmp_path / "out")]
    assert cli.main(["stream", "commercial_price_panel", *args]) == 0
    assert "41.5" in capsys.readouterr().out


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert cli.main(["run", "panel_summary", "--data", str(tmp_path)]) == 1
    assert "nothing matches" in caplog.text
