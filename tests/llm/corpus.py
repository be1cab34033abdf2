"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "row",
    "spans",
    "size",
    "words",
    "verdict",
    "_salt",
    "a.b",
)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnoäé") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (rng.choices(alphabet, k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, special characters, duplicate IDs and rows, and two very long texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "\x00 日本語 のテキスト 😀 İSTANBUL ǅ é ́x | <|endoftext|> it's"),
        (None, generate_text(905, 60)),
        (None, generate_text(906, 60)),
        (None, None),
        (907, generate_text(907, 60)),
        (907, generate_text(907, 60)),
        (908, generate_text(908, 60)),
        (908, generate_text(906, 60)),
        (-909, generate_text(909, 40_000) + " " + generate_text(910, 50)),
        (910, generate_text(910, 50)),
        (911, "x" * 70_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ID, text, ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    docs = table(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", *rows
    )
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_retained_rows(result_df: DataFrame, docs: DataFrame) -> list[tuple]:
    """Collect rows without the conflicting columns, asserting they and the schema are unchanged."""
    assert result_df.dtypes == docs.dtypes
    rows = list(map(tuple, result_df.collect()))
    n_conflicting = len(CONFLICTING_COLUMNS)
    assert all(row[-n_conflicting:] == CONFLICTING_COLUMNS for row in rows)
    return [row[:-n_conflicting] for row in rows]


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def find_marked_spans(mask: Sequence[bool]) -> tuple[tuple[int, int], ...]:
    """Return the start and exclusive end of each maximal run of true values."""
    padded = [False, *mask, False]
    boundaries = [i for i in range(len(mask) + 1) if padded[i] != padded[i + 1]]
    return tuple(zip(boundaries[::2], boundaries[1::2], strict=True))


def create_corpus_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with document and benchmark views over ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"create view {name} as from read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection
