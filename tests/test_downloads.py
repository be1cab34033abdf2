"""Tests for validating responses and applying releases. All URLs and bodies are synthetic."""

import csv
import datetime
import io
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from panelwright.plans.revisions import refresh_policy_rates, upsert_credit_gap
from panelwright.sources.csv_text import split_documents
from panelwright.sources.keyed_table import VersionedTable
from tests.support import bag, make_input_df, table

GAP_HEADER = "BORROWERS_CTY,CG_DTYPE,TIME_PERIOD,OBS_VALUE\n"
RATE_HEADER = "FREQ,REF_AREA,TIME_PERIOD,OBS_VALUE,OBS_STATUS\n"


def make_download_row(download_id, body, dataset="credit_gap", day=1, **overrides):
    source_fields = {
        "dataset": dataset,
        "url": "https://stats.invalid",
        "filename": "f.csv",
    }
    response_fields = {
        "fetched_at": datetime.datetime(2025, 1, day),
        "http_status": 200,
        "body": body,
    }
    return {"download_id": download_id} | source_fields | response_fields | overrides


def make_downloads_df(spark, *rows):
    return make_input_df(spark, "source_downloads", rows)


FIELDS = st.text(alphabet=' a1,"\\é\u2028😀', max_size=6)
DOCUMENTS = st.lists(st.lists(FIELDS, min_size=2, max_size=3), min_size=1, max_size=6)


@settings(max_examples=5, deadline=None, database=None)
@given(documents=st.lists(DOCUMENTS, min_size=10, max_size=20))
def test_split_documents_round_trips_csv_writer_output(spark, documents):
    bodies = []
    for index, lines in enumerate(documents):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if index % 2 else csv.QUOTE_MINIMAL
        ).writerows(lines)
        bodies.append((index, buffer.getvalue()))
    for row in split_documents(
        table(spark, "number int, body string", *bodies), "body"
    ).collect():
        header, *lines = documents[row.number]
        assert row.header == header
        assert row.records == [line for line in lines if len(line) == len(header)]
        assert len(row.bad_lines) == len(lines) - len(row.records)


def test_long_quoted_field_is_not_truncated(spark):
    body = 'A,B\n1,"' + 'x,""' * 50_000 + '"'
    [row] = split_documents(table(spark, "body string", (body,)), "body").collect()
    assert row.records == [["1", 'x,"' * 50_000]]


def test_upserts_are_idempotent_and_ignore_older_releases(spark, outputs):
    existing_rows = [
        {"borrowers_cty": "NA", "cg_dtype": code, "time_period": "q", "obs_value": "1"}
        for code in "AAB"
    ]
    source_df = make_input_df(spark, "credit_gap", existing_rows)
    newer_df = make_downloads_df(
        spark,
        make_download_row(1, GAP_HEADER + "NA,A,q,2\nNA,C,q,2\n,C,q,2\n", day=5),
        make_download_row(2, GAP_HEADER + "NA,A,q,3\nNA,A,q,..\n", day=5),
    )
    older_df = make_downloads_df(
        spark, make_download_row(9, GAP_HEADER + "NA,A,q,7\nNA,C,q,7\n", day=4)
    )
    expected = bag(
        [("A", 0, 2, "updated"), ("B", 1, None, "kept"), ("C", 2, 1, "inserted")]
    )
    for releases_df in (newer_df, newer_df, older_df):
        merged_df = upsert_credit_gap(source_df, releases_df, outputs)
        assert bag(merged_df.drop("borrowers_cty", "time_period")) == expected


class TestPolicyRateRefresh:
    @pytest.fixture
    def source(self, spark):
        monthly_rates = {"2005-01": "5", "2005-02": "3", "2005-04": "4", "2005-10": "1"}
        rows = [
            {"freq": "M", "ref_area": "NA", "time_period": month, "obs_value": value}
            for month, value in monthly_rates.items()
        ]
        return make_input_df(spark, "central_bank_policy_rate", rows)

    @staticmethod
    def release(spark, day, lines):
        return make_downloads_df(
            spark,
            make_download_row(
                day, RATE_HEADER + lines, "central_bank_policy_rate", day
            ),
        )

    def test_applies_rate_decreases_deletions_and_reinsertions(
        self, spark, source, outputs
    ):
        first_df = self.release(
            spark, 1, "M,NA,2005-01,2,A\nM,NA,2005-04,4,M\nM,NA,2005-07,6,\n"
        )
        assert bag(
            refresh_policy_rates(source, first_df, outputs).drop("country")
        ) == bag([("2005-Q1", 3, 5), ("2005-Q3", 6, None), ("2005-Q4", 1, 1)])
        second_df = self.release(spark, 2, "M,NA,2005-02,1,A\nM,NA,2005-04,8,A\n")
        expected = bag(
            [
                ("2005-Q1", 2, 5),
                ("2005-Q2", 8, 4),
                ("2005-Q3", 6, None),
                ("2005-Q4", 1, 1),
            ]
        )
        for releases_df in (second_df, first_df):
            assert (
                bag(refresh_policy_rates(source, releases_df, outputs).drop("country"))
                == expected
            )

    def test_rerun_recovers_from_failure_before_panel_update(
        self, spark, source, outputs, monkeypatch
    ):
        panel = VersionedTable(
            spark, outputs.path("policy_rate_panel"), ["country", "year_quarter"]
        )
        release_df = self.release(spark, 1, "M,NA,2005-01,9,A\n")
        original_update = VersionedTable.update

        def fail_on_panel_update(self, changes, version=None):
            if self.folder == panel.folder and version is None:
                raise InterruptedError
            return original_update(self, changes, version)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(VersionedTable, "update", fail_on_panel_update)
            refresh_policy_rates(source, release_df, outputs)
        assert sorted(row.quarterly_max for row in panel.read().collect()) == [1, 4, 5]
        refreshed_df = refresh_policy_rates(source, release_df, outputs)
        assert sorted(row.quarterly_max for row in refreshed_df.collect()) == [1, 4, 9]
