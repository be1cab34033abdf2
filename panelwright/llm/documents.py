"""Helpers for reading corpus tables and building their row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from panelwright.sources.files import resolve_path

# Join key for attaching per-row results to the input rows. Neither column is ever null.
ROW_KEY = ["doc", "variant"]

WHITESPACE_CHARS = r"\x20\x09-\x0D"

NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(resolve_path(data_dir, f"{name}.parquet"))


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_cols: str) -> list[Column]:
    """Return the key columns: the id (nulls sort last) and a hash to disambiguate duplicate ids.

    Rows share a key only if they have the same id, text and ``extra_cols`` values.
    """
    # Spark's hash skips nulls, so null flags are needed to encode which column a value came from.
    return [
        coalesce(doc_id(), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64("text", *extra_cols, *map(isnull, extra_cols)).alias("variant"),
    ]


def pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the row key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(*extra_cols), struct("*").alias("row"))


def unpack_rows_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text and recomputing ``n_chars`` if present."""
    row_schema = rows.schema["row"].dataType
    unpacked = rows.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in row_schema.names:
        return unpacked
    return unpacked.withColumn(
        "n_chars", length("text").cast(row_schema["n_chars"].dataType)
    )


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")
