"""Builds store data compactly and delete intermediate tables they no longer need."""

from itertools import product
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelwright import runtime
from panelwright.operators import lookup
from panelwright.sources import scratch
from tests.support import bag, write_input

CODES = [f"C{n}" for n in range(6)]
N_QUARTERS = len(CODES) * 5 * 4
N_ROWS = 27 * N_QUARTERS


@pytest.fixture
def inputs(tmp_path):
    """Write five years of synthetic input data for six countries."""
    policy_rows, gap_rows = [], []
    for n, (year, quarter, code) in enumerate(
        product(range(2000, 2005), range(1, 5), CODES)
    ):
        policy_row = {
            "country": f"Land {code}",
            "iso2": code,
            "ae": 1,
            "emde": 0,
            "obs_year": year,
        }
        policy_rows.append(
            policy_row
            | {"obs_month": 3 * quarter, "ltv_t": int(n % 5 == 0), "ltv_l": 2}
        )
        gap_row = {
            "borrowers_cty": code,
            "cg_dtype": "B",
            "time_period": f"{year}-Q{quarter}",
        }
        gap_rows.append(gap_row | {"obs_value": str(n % 7)})
    folder = tmp_path / "in"
    write_input(folder, "policy_tightening", policy_rows)
    write_input(folder, "policy_loosening", policy_rows)
    write_input(folder, "credit_gap", gap_rows)
    return write_input(
        folder, "country_scope", [{"iso3": code, "iso2": code} for code in CODES]
    )


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    """Use a per-test directory for intermediate tables. Checkpoints stay in the session directory."""
    runtime.shared_folder(spark)
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


def get_compression_codecs(folder: str) -> set[str]:
    """Return the codecs of the non-empty Parquet files under a directory, recursively."""
    footers = map(pq.read_metadata, Path(folder).rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def count_stored_rows(folder: str | Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in Path(folder).rglob("part-*"))


def test_split_by_keys_has_no_false_negatives_even_with_saturated_filter(
    spark, monkeypatch
):
    facts_df = spark.range(4000).selectExpr(
        "nullif(id % 2000, 0) as a", "string(null) as b", "id"
    )
    keys_df = facts_df.where("id % 10 = 0")
    for n_words, max_candidates in ((lookup.MAX_FILTER_WORDS, 600), (1, 4000)):
        monkeypatch.setattr(lookup, "MAX_FILTER_WORDS", n_words)
        candidates, unmatched = map(
            bag, lookup.split_by_keys(facts_df, keys_df, ["a", "b"])
        )
        assert candidates + unmatched == bag(facts_df)
        assert bag(keys_df) <= candidates and candidates.total() <= max_candidates


@pytest.fixture
def scratch_rows(shared, monkeypatch):
    """Record the total row count across intermediate tables after each save."""
    counts, save_step = [], scratch.save_step

    def save_and_count(*args):
        saved = save_step(*args)
        counts.append(count_stored_rows(shared))
        return saved

    monkeypatch.setattr(scratch, "save_step", save_and_count)
    return counts


def test_multi_pass_sort_stores_one_unsorted_batch_at_a_time(
    spark, shared, scratch_rows
):
    df = spark.range(3000).selectExpr("nullif(id % 300, 0) as key", "id % 7 as value")
    scratch_dir = scratch.ScratchDirectory(spark, "sorting")
    sorted_df = scratch_dir.save_sorted(
        df, ["key", "value"], rows_per_file=500, n_passes=3
    )
    assert bag(sorted_df) == bag(df)
    assert max(scratch_rows) < 1.5 * 3000 and count_stored_rows(shared) == 3000
    for file in shared.rglob("part-*"):
        pairs = pd.read_parquet(file).fillna(0).values.tolist()
        assert pairs == sorted(pairs)
    scratch_dir.release(sorted_df)
    assert count_stored_rows(shared) == 0
