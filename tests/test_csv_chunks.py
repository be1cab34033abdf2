"""Regular CSV chunks are parsed on a fast path that produces the same rows."""

import random
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import cloudpickle

from panelwright.sources import csv_files
from tests.support import bag


def test_regular_records_bypass_regex_parser(spark, tmp_path, monkeypatch):
    (tmp_path / "1.csv").write_bytes(b'a,b\r\nNA,"x,\r\n""y"\n\nshort\n007,""\r\n')
    regex_parser = csv_files._records
    monkeypatch.setattr(
        csv_files, "_records", lambda chunks: regex_parser(chunks).limit(0)
    )
    df, _ = csv_files.read_csv(spark, str(tmp_path), str.lower)
    assert bag(df) == bag([("NA", 'x,\r\n"y'), ("007", None)])


def test_fast_path_matches_regex_parser(spark, tmp_path, monkeypatch):
    # Synthetic data that deliberately includes stray quotes and control characters.
    regular_fields = [
        "",
        " ",
        "NA",
        "\\",
        "#",
        "\ufeffx",
        "é😀",
        '""',
        '""""',
        '"a,b"',
        '"\r"',
        '"a\n\nb"',
    ]
    malformed_fields = ['5" disk', '"a"b', ' "a"', "a\rb", "\r", "\0", '"\0"']
    choices = random.Random(0).choices
    for name, header in {"1.csv": "a,b,c", "2.csv": "\n\nc,a", "3.csv": "b"}.items():
        lines = [
            ",".join(choices(regular_fields * 9 + malformed_fields, k=n))
            for n in choices([1, 2, 3, 4], k=600)
        ]
        text = "".join(line + choices(["\n", "\r\n"])[0] for line in [header, *lines])
        (tmp_path / name).write_bytes(text.encode())
    monkeypatch.setattr(csv_files, "CHUNK_BYTES", 60)
    rows = bag(csv_files.read_csv(spark, str(tmp_path), str.lower)[0])
    monkeypatch.setattr(csv_files, "_REGULAR", "matches no chunk")
    assert rows == bag(csv_files.read_csv(spark, str(tmp_path), str.lower)[0])
    assert rows.total() > 400


def test_chunks_are_written_in_small_row_groups(spark, tmp_path, monkeypatch):
    (tmp_path / "1.csv").write_text("a\n" * 100)
    monkeypatch.setattr(csv_files, "CHUNK_BYTES", 1)
    df, _ = csv_files.read_csv(spark, str(tmp_path), str.lower)
    [file] = df.inputFiles()
    assert pq.read_metadata(Path(file.removeprefix("file:"))).num_row_groups == 7


def test_parser_unpickles_without_package_installed():
    pickled = cloudpickle.dumps([csv_files._join_lines, csv_files._parse_regular])
    script = "import pickle, sys; sys.modules['panelwright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, check=True, timeout=120
    )
