"""Read Parquet and CSV tables using their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelwright.operators.columns import find_missing_columns, cast_to_schema
from panelwright.runtime import map_concurrently, create_small_dataframe
from panelwright.sources.csv_files import read_csv
from panelwright.sources.files import find_one, glob_paths, resolve_path
from panelwright.sources.schemas import (
    HEADER_ALIASES,
    SCHEMAS,
    SHEET_SUFFIXES,
    build_sheet_schema,
)

log = logging.getLogger(__name__)

# RFC 4180 quoting. The fixed line separator keeps carriage returns inside values intact.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Sheets are re-exported for each edition, so file names may have a suffix such as a date.
SHEET_PATTERNS = {sheet: f"policy_{sheet}*" for sheet in SHEET_SUFFIXES}

# A Unicode noncharacter, used as the null marker so Spark does not read "" as null.
_SENTINEL_CHAR = "\uffff"


class StoredTable(NamedTuple):
    """A table's rows and, for CSV sources, the malformed records excluded from them."""

    rows: DataFrame
    malformed: DataFrame | None = None

    def typed(self, schema: StructType) -> StoredTable:
        """Return a copy with the rows cast to ``schema``."""
        return self._replace(rows=cast_to_schema(self.rows, schema))

    def is_empty(self) -> bool:
        """Check for an empty table. CSV files were already scanned, so one record is enough."""
        return self.rows.isEmpty() if self.malformed is None else not self.rows.take(1)


def get_table_pattern(name: str) -> str:
    """Return the glob pattern used to locate a table in a directory."""
    return name + "{,.parquet,.csv}"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named input table from ``folder``."""
    return read_path(
        spark, resolve_path(folder, get_table_pattern(table_name)), SCHEMAS[table_name]
    )


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read input tables concurrently and return them keyed by name."""
    return map_concurrently(
        spark, lambda name, _: read_table(spark, folder, name), dict.fromkeys(names)
    )


def read_sheet(
    spark: SparkSession, folder: str, sheet: str, pattern: str | None = None
) -> DataFrame:
    """Read the ``tightening`` or ``loosening`` sheet, located by its glob pattern."""
    return read_path(
        spark,
        resolve_path(folder, pattern or SHEET_PATTERNS[sheet]),
        build_sheet_schema(sheet),
    )


def read_sheets(
    spark: SparkSession, folder: str, patterns: Mapping[str, str] = SHEET_PATTERNS
) -> dict[str, DataFrame]:
    """Read the policy sheets concurrently and return them keyed by name."""
    return map_concurrently(spark, partial(read_sheet, spark, folder), patterns)


def read_path(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Read the single Parquet or CSV table matching ``pattern`` and cast it to ``schema``."""
    return cast_to_schema(read_raw_table(spark, pattern, schema), schema)


def read_raw_table(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Return the rows from :func:`open_table`, warning if malformed records were dropped."""
    df, malformed_df = open_table(spark, pattern, schema)
    if malformed_df is not None and (n_malformed := malformed_df.count()):
        log.warning("leaving out %d malformed records of %s", n_malformed, pattern)
    return df


def open_table(spark: SparkSession, pattern: str, schema: StructType) -> StoredTable:
    """Open a table without casting its source types. CSV columns are read as strings.

    A declared column is read if any file contains it, and is null for files that do not. A column
    missing from every file is omitted so validation can report it. Undeclared columns pass through.
    """
    path = find_one(spark, pattern)
    if not _is_csv(spark, path):
        return StoredTable(_read_parquet(spark, path, schema))
    df, malformed_df = read_csv(
        spark, path, partial(_normalize_column_name, schema=schema)
    )
    return StoredTable(
        df if df.columns else create_small_dataframe(spark, [], schema), malformed_df
    )


def read_saved_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read this library's CSV output losslessly, failing on a header mismatch or bad value."""
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": _SENTINEL_CHAR,
    }
    return (
        spark.read.schema(schema)
        .options(multiLine=True, **CSV_OPTIONS, **strict_options)
        .csv(path)
    )


def _is_csv(spark: SparkSession, path: str) -> bool:
    basename = path.rsplit("/", 1)[-1]
    if basename.endswith(".parquet"):
        return False
    return ".csv" in basename or bool(glob_paths(spark, f"{path}/*.csv*", limit=1))


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet, merging schemas only if the file Spark samples lacks a declared column."""
    if not find_missing_columns(df := spark.read.parquet(path), schema.names):
        return df
    merged_schema = spark.read.parquet(path, mergeSchema=True).schema
    declared_fields = [
        merged_schema[name] for name in schema.names if name in merged_schema.names
    ]
    extra_fields = [field for field in merged_schema if field.name not in schema.names]
    return spark.read.schema(StructType(declared_fields + extra_fields)).parquet(path)


def _normalize_column_name(heading: str, schema: StructType) -> str:
    name = heading.lower()
    return alias if (alias := HEADER_ALIASES.get(name)) in schema.names else name
