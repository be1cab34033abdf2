"""Tests for reading, writing and updating tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from panelwright import runtime
from panelwright.errors import ConfigError, MissingInputError
from panelwright.session import SQL_DEFAULTS, apply_defaults
from panelwright.sources import csv_files
from panelwright.sources.keyed_table import DELETED, VersionedTable
from panelwright.sources.tables import read_table
from tests.support import bag, table, write_input

# Synthetic values that CSV writers and readers often corrupt.
EDGE_CASE_STRINGS = [
    "NA",
    "NaN",
    "007",
    " a ",
    "a,b",
    '"',
    'x"y',
    "\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "é😀",
]


class TestCsv:
    def test_csv_round_trip_preserves_values(self, spark, outputs):
        rows = [(text, 0.1 + 0.2, True) for text in EDGE_CASE_STRINGS]
        rows += [("", -0.0, False), (None, None, None)]
        saved_df = outputs.csv(
            "t", table(spark, "text string, x double, flag boolean", *rows)
        )
        assert bag(saved_df) == bag(rows)
        for file in Path(outputs.path("t")).glob("*.csv"):
            assert file.read_bytes().startswith(b"text,x,flag\n")

    def test_source_columns_are_matched_by_header(self, spark, tmp_path):
        text = '\ufeffOBS_VALUE,VALUE,"REF_AREA",TITLE\r\n1.5,R,NA,"two\r\nlines"\r\n'
        (tmp_path / "residential_property_price.csv").write_bytes(text.encode())
        [row] = read_table(spark, str(tmp_path), "residential_property_price").collect()
        assert (row.obs_value, row.value_type, row.ref_area) == ("1.5", "R", "NA")

    def test_large_file_with_multiline_values_is_split_across_partitions(
        self, spark, tmp_path
    ):
        lines = [f'{n},"a\nb"' if n % 999 == 0 else f"{n}," for n in range(30_000)]
        (tmp_path / "credit_gap.csv").write_text(
            "\n".join(["OBS_VALUE,OBS_COMMENT", *lines])
        )
        with runtime.settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
            df = read_table(spark, str(tmp_path), "credit_gap")
            rows = df.withColumn("task", spark_partition_id()).collect()
        assert sorted(int(row.obs_value) for row in rows) == list(range(30_000))
        assert len({row.task for row in rows}) > 5

    @pytest.mark.parametrize(
        ("split_bytes", "chunk_bytes"), [(2**20, 2**20), (23, 2**20), (99, 1)]
    )
    def test_split_size_does_not_affect_parsed_rows(
        self, spark, tmp_path, monkeypatch, split_bytes, chunk_bytes
    ):
        # Synthetic CSV that deliberately has missing fields, extra fields and an unclosed quote.
        csv_text = (
            '\ufeff\r\nA,B\r\n1,lf\n2,crlf\r\n\n3,"c\rr"\r\n4,"x\r\n\n5,fake\n"",""\n'
            + "long\n" * 9
            + '"\n6,5" disk\nshort\n7,1,234\n"8\n",",\n"\n9,""\n10,"open\n11,lost\n12,lost'
        )
        (tmp_path / "1.csv").write_bytes(csv_text.encode())
        (tmp_path / "2.csv").write_bytes(b'b,"C\nD",a\nswapped,extra,13')
        monkeypatch.setattr(csv_files, "CHUNK_BYTES", chunk_bytes)
        with runtime.settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            chunks_df = runtime.materialize(csv_files._chunks(spark, str(tmp_path)))
        monkeypatch.setattr(csv_files, "_chunks", lambda *_: chunks_df)
        valid_df, malformed_df = csv_files.read_csv(spark, str(tmp_path), str.lower)
        multiline_value = 'x\r\n\n5,fake\n","\n' + "long\n" * 9
        values = {
            "1": "lf",
            "2": "crlf",
            "3": "c\rr",
            "4": multiline_value,
            "6": '5" disk',
            "8\n": ",\n",
        }
        expected = [(*pair, None) for pair in (*values.items(), ("9", None))]
        assert valid_df.columns == ["a", "b", "c\nd"]
        assert bag(valid_df) == bag([*expected, ("13", "swapped", "extra")])
        reasons = {
            line: row.reason
            for row in malformed_df.collect()
            for line in row.record.splitlines()
        }
        assert reasons == {
            **dict.fromkeys(["short", "7,1,234"], "expected 2 fields"),
            **dict.fromkeys(
                ['10,"open', "11,lost", "12,lost"], "quote is never closed"
            ),
        }

    def test_exported_sheet_is_cast_to_declared_schema(self, spark, tmp_path):
        (tmp_path / "policy_tightening.csv").write_text(
            "Country,Year,Month,LTV_T\nX,2005.0,7,1.0\n"
        )
        sheet_df = read_table(spark, str(tmp_path), "policy_tightening")
        assert sheet_df.dtypes[1:] == [
            ("obs_year", "int"),
            ("obs_month", "int"),
            ("ltv_t", "int"),
        ]
        assert bag(sheet_df) == bag([("X", 2005, 7, 1)])


class TestFinding:
    def test_raises_on_missing_table(self, spark, tmp_path):
        with pytest.raises(MissingInputError):
            read_table(spark, str(tmp_path), "credit_gap")

    def test_raises_on_multiple_matching_paths(self, spark, tmp_path):
        (tmp_path / "credit_gap.csv").touch()
        with pytest.raises(ConfigError, match="more than one match"):
            read_table(spark, write_input(tmp_path, "credit_gap", []), "credit_gap")


class TestOutputs:
    def test_write_overwrites_only_target_table(self, spark, outputs):
        outputs.parquet("t", table(spark, "part string, n int", ("old", 1)), ["part"])
        Path(outputs.path("notes.txt")).write_text("keep")
        saved_df = outputs.parquet(
            "t", table(spark, "part string, n int", ("007", 2)), ["part"]
        )
        assert bag(saved_df) == bag([("007", 2)])
        assert Path(outputs.path("notes.txt")).read_text() == "keep"

    def test_refuses_to_overwrite_directory_not_created_by_previous_run(
        self, spark, outputs
    ):
        unrelated_file = Path(outputs.path("sample/theirs.txt"))
        unrelated_file.parent.mkdir(parents=True)
        unrelated_file.write_text("keep")
        with pytest.raises(ConfigError, match="no output of an earlier run"):
            outputs.parquet("sample", spark.range(1))
        assert unrelated_file.read_text() == "keep"


class TestKeyedTable:
    CHANGES = f"key string, n int, {DELETED} boolean"

    @pytest.fixture
    def stored(self, spark, tmp_path):
        versioned_table = VersionedTable(
            spark, str(tmp_path / "t"), ["key"], compact_every=3
        )
        versioned_table.update(
            table(spark, "key string, n int", ("a", 1), ("b", 1), ("c", 1))
        )
        return versioned_table

    def test_upserts_deletes_and_compaction(self, spark, stored):
        snapshot_df = stored.read()
        stored.update(
            table(
                spark, self.CHANGES, ("a", 2, False), ("b", None, True), ("c", 2, False)
            )
        )
        stored.update(
            table(
                spark, self.CHANGES, ("a", 3, False), ("c", None, True), ("d", 3, False)
            )
        )
        assert (
            bag(stored.read()) == bag([("a", 3), ("d", 3)]) and not stored.superseded()
        )
        stored.update(table(spark, self.CHANGES, ("b", 4, False)))
        assert bag(stored.read()) == bag([("a", 3), ("b", 4), ("d", 3)])
        assert len(stored.superseded()) == 4
        assert bag(snapshot_df) == bag([("a", 1), ("b", 1), ("c", 1)])

    def test_committed_version_is_not_reapplied(self, spark, stored):
        assert not stored.update(table(spark, "key string, n int", ("a", 9)), version=0)
        assert stored.read().where("n = 9").isEmpty()

    def test_failed_update_leaves_table_unchanged(self, spark, stored):
        failing_df = spark.range(0, 4, 1, 4).selectExpr(
            "string(id) as key", "int(if(id = 3, raise_error('lost'), 9)) as n"
        )
        with pytest.raises(Exception, match="lost"):
            stored.update(failing_df)
        assert stored.version() == 0 and stored.read().count() == 3
        assert (
            stored.update(failing_df.withColumn("n", lit(9)))
            and stored.read().count() == 7
        )


class TestRuntime:
    @staticmethod
    def session_without_folder(master):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs

    def test_cluster_session_requires_checkpoint_dir(self):
        with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
            runtime.shared_folder(self.session_without_folder("yarn")[0])

    def test_local_session_gets_default_checkpoint_dir(self):
        session, checkpoint_dirs = self.session_without_folder("local[2]")
        assert [runtime.shared_folder(session)] == checkpoint_dirs

    def test_run_paths_are_unique_and_under_shared_folder(self, spark):
        first_path, second_path = (
            runtime.unique_run_path(spark, "job") for _ in range(2)
        )
        assert first_path != second_path and first_path.startswith(
            runtime.shared_folder(spark)
        )

    def test_defaults_do_not_override_explicit_config(self, spark):
        explicit_key, unset_key, *_ = SQL_DEFAULTS
        spark.conf.set(explicit_key, "1m")
        spark.conf.unset(unset_key)
        conf_values = [
            apply_defaults(spark).conf.get(key) for key in (explicit_key, unset_key)
        ]
        spark.conf.set(explicit_key, SQL_DEFAULTS[explicit_key])
        assert conf_values == ["1m", SQL_DEFAULTS[unset_key]]

    def test_read_table_does_not_modify_session_config(self, spark, tmp_path):
        session = spark.newSession()
        original_conf = session.conf.getAll
        read_table(session, write_input(tmp_path, "credit_gap", []), "credit_gap")
        assert session.conf.getAll == original_conf

    def test_repartitions_only_small_scans_and_coalesces_only_large_scans(self, spark):
        small_df = spark.range(0, 10, 1, 1)
        large_df = spark.range(0, 10**6, 1, 50_000)
        assert runtime.repartition_small_scan(
            small_df
        ).rdd.getNumPartitions() == runtime.parallelism(spark)
        assert runtime.coalesce_large_scan(large_df).rdd.getNumPartitions() < 5000
        assert (
            runtime.repartition_small_scan(large_df) is large_df
            and runtime.coalesce_large_scan(small_df) is small_df
        )

    def test_run_concurrently_waits_for_all_actions_before_raising(self, spark):
        results = []
        with pytest.raises(ZeroDivisionError):
            runtime.run_concurrently(
                spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
            )
        assert results == [3]
