"""Tests for streaming jobs across batches, restarts and replays. Download data is synthetic."""

import datetime
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from panelwright.errors import ConfigError
from panelwright.operators import lookup
from panelwright.plans import indicators
from panelwright.runtime import settings
from panelwright.sources.keyed_table import VersionedTable
from panelwright.sources.tables import read_table
from panelwright.streaming import jobs
from panelwright.streaming.feeds import StreamOutputConfig, read_landing_stream
from tests.support import bag, make_input_df, write_input

POLICY_ROW = {"iso2": "NA", "obs_year": 2005, "obs_month": 7}
PRICE_ROW = {"freq": "Q", "ref_area": "NA", "time_period": "2005-Q3"}


class StreamingJobHarness:
    """Test harness that writes files to a landing directory and restarts the job on each run."""

    def __init__(self, spark, landing_dir, outputs, table_name, job):
        self.spark = spark
        self.folder = landing_dir
        self.outputs = outputs
        self.table, self.job = table_name, job
        self.folder.mkdir()

    def deliver(self, *rows):
        write_input(
            self.folder,
            self.table,
            rows,
            f"delivery-{len(list(self.folder.iterdir()))}",
        )
        return self

    def start(self, interval=None):
        stream = read_landing_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )
        return self.job(stream, StreamOutputConfig(self.outputs, interval))

    def run(self):
        return self.start().finish()


@pytest.fixture
def feed_of(spark, tmp_path, outputs):
    return partial(StreamingJobHarness, spark, tmp_path / "landing", outputs)


def test_late_arriving_months_are_aggregated_after_restart(spark, feed_of, outputs):
    harness = feed_of("policy_tightening", jobs.tightening_panel)
    harness.deliver(
        POLICY_ROW | {"ltv_t": 2},
        POLICY_ROW | {"obs_year": 2024},
        POLICY_ROW | {"obs_month": 0},
    ).run()
    panel_df = harness.deliver(
        POLICY_ROW | {"ltv_t": 1}, POLICY_ROW | {"obs_month": 13}
    ).run()
    assert panel_df.count() == 2 * 27
    assert bag(panel_df.where("obs_agg > 0")) == bag([("NA", "ltv", "2005-Q3", 3, 2)])
    rejected_df = spark.read.parquet(outputs.path("rejected/policy_tightening"))
    assert bag(rejected_df.select("obs_month")) == bag([(0,), (13,)])


@pytest.mark.parametrize(
    "stored_first", [False, True], ids=["before storing", "after storing"]
)
def test_interrupted_batch_is_applied_exactly_once(feed_of, monkeypatch, stored_first):
    harness = feed_of("commercial_property_price", jobs.commercial_price_panel)
    for value in ("1", "2", "6"):
        harness.deliver(PRICE_ROW | {"obs_value": value})
    original_update = VersionedTable.update

    def fail_on_second_batch(table, changes, version):
        if version == 0 or stored_first:
            original_update(table, changes, version)
        if version == 1:
            raise InterruptedError
        return True

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "update", fail_on_second_batch)
        harness.run()
    assert bag(harness.run()) == bag([("NA", "2005-Q3", 3, 3.0)])


def test_raises_when_output_exists_without_checkpoint(spark, feed_of, outputs):
    VersionedTable(spark, outputs.path("commercial_price_panel"), ["id"]).update(
        spark.range(1)
    )
    with pytest.raises(ConfigError, match="progress folder is gone"):
        feed_of("commercial_property_price", jobs.commercial_price_panel).run()


def test_empty_stream_produces_empty_result(feed_of):
    assert (
        feed_of("commercial_property_price", jobs.commercial_price_panel)
        .run()
        .isEmpty()
    )


def test_job_with_trigger_interval_processes_files_and_stays_active(feed_of):
    harness = feed_of("commercial_property_price", jobs.commercial_price_panel)
    running_job = harness.deliver(PRICE_ROW | {"obs_value": "4"}).start(
        "200 milliseconds"
    )
    try:
        deadline = time.monotonic() + 60
        while running_job.result().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert bag(running_job.result()) == bag([("NA", "2005-Q3", 1, 4.0)])
        assert all(query.isActive for query in running_job.queries)
    finally:
        running_job.stop()


def test_redelivered_exchange_rates_are_deduplicated(feed_of):
    base_row = {"freq": "M", "eer_basket": "B", "eer_type": "N", "ref_area": "NA"}
    july_row = base_row | {"time_period": "2005-07", "obs_value": "90"}
    august_row = base_row | {"time_period": "2005-08", "obs_value": "100"}
    harness = feed_of("effective_exchange_rate", jobs.exchange_rate_panel)
    harness.deliver(july_row, july_row).run()
    assert bag(harness.deliver(august_row, july_row).run()) == bag(
        [("NA", "2005-Q3", 95.0, None)]
    )


def test_failed_or_older_download_does_not_overwrite_latest(feed_of):
    def make_download(download_id, day, filename="a.csv", status=200):
        request_fields = {
            "dataset": "d",
            "url": "https://stats.invalid",
            "filename": filename,
        }
        response_fields = {
            "fetched_at": datetime.datetime(2025, 1, day),
            "http_status": status,
        }
        return (
            request_fields
            | response_fields
            | {"download_id": download_id, "body": f"body {download_id}"}
        )

    harness = feed_of("source_downloads", jobs.latest_downloads)
    harness.deliver(
        make_download(1, 5), make_download(2, 5), make_download(3, 5, filename="")
    ).run()
    latest_df = harness.deliver(
        make_download(4, 4),
        make_download(5, 9, status=503),
        make_download(6, 9, "b.csv", None),
    ).run()
    assert bag(latest_df) == bag(
        [("a.csv", 4, 3, 2, "body 2"), ("b.csv", 1, 0, None, None)]
    )


def test_actions_are_emitted_once_per_matching_scope_row(spark, feed_of):
    scope_rows = [
        {"iso3": code, "iso2": "NA", "country_name": code} for code in ("NEW", "OLD")
    ]
    scope_df = make_input_df(spark, "country_scope", [*scope_rows, {"iso3": "NIL"}])
    harness = feed_of(
        "policy_tightening", partial(jobs.scoped_policy_actions, scope=scope_df)
    )
    harness.deliver(
        POLICY_ROW | {"ltv_t": 2, "sum_17_t": 2},
        POLICY_ROW | {"iso2": None, "ltv_t": 1},
    ).run()
    actions_df = harness.deliver(
        POLICY_ROW | {"rr_fcd_t": 1}, POLICY_ROW | {"iso2": "ZZ", "ltv_t": 1}
    ).run()
    assert bag(
        actions_df.select("year_month", "policy_tool", "obs", "country_name")
    ) == bag(
        ("2005-07", *action, name)
        for action in [("ltv", 2), ("rr_fcd", 1)]
        for name in ("NEW", "OLD")
    )


def test_skewed_country_is_salted_when_scope_is_too_large_to_broadcast(
    spark, feed_of, monkeypatch, many_partitions
):
    monkeypatch.setattr(lookup, "measured_bytes", lambda df: 2**40)
    scope_df = make_input_df(spark, "country_scope", [{"iso3": "NAM", "iso2": "NA"}])
    harness = feed_of(
        "policy_tightening", partial(jobs.scoped_policy_actions, scope=scope_df)
    )
    harness.deliver(
        *(POLICY_ROW | {"obs_year": year, "ltv_t": 1} for year in range(1000, 3000))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows_per_file = bag(harness.run().select(input_file_name()))
    assert rows_per_file.total() == 2000 and max(rows_per_file.values()) < 700
