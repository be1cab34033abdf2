"""Write a job's output tables as Parquet or CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from panelwright.errors import ConfigError
from panelwright.runtime import map_tables_concurrently, unique_run_path
from panelwright.sources.files import exists, touch, resolve_path
from panelwright.sources.tables import CSV_OPTIONS, read_saved_csv

log = logging.getLogger(__name__)

# Multiline CSV files aren't splittable, so each file must be small enough for one task to read.
MAX_CSV_ROWS_PER_FILE = 2_000_000

# Tables up to this row count are left uncompressed so they open directly in a spreadsheet.
MAX_PLAIN_CSV_ROWS = 100_000


@dataclass(frozen=True)
class OutputWriter:
    """Write each table to its own subdirectory of an output directory.

    Writing a table overwrites any complete or partial output from an earlier run, so jobs are safe
    to rerun. Nothing else is overwritten: a subdirectory that this library didn't create raises
    ``ConfigError``. Each write method returns the table as read back from its files.
    """

    folder: str
    is_new: bool = False

    @classmethod
    def of(
        cls, spark: SparkSession, job: str, folder: str | None = None
    ) -> OutputWriter:
        """Create a writer for ``folder``, defaulting to a new run directory in shared storage."""
        return (
            cls(str(folder))
            if folder
            else cls(unique_run_path(spark, job), is_new=True)
        )

    def path(self, name: str) -> str:
        """Return the output path of the named table."""
        return resolve_path(self.folder, name)

    def within(self, name: str) -> OutputWriter:
        """Return a writer for a subdirectory that holds a group of tables."""
        return OutputWriter(self.path(name), self.is_new)

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet, partitioned by the ``partition_by`` columns."""
        self._writer(name, df).partitionBy(*partition_by).parquet(self.path(name))
        saved_df = df.sparkSession.read.schema(df.schema).parquet(self.path(name))
        return saved_df.select(*df.columns) if partition_by else saved_df

    def csv(self, name: str, df: DataFrame, gzip: bool = False) -> DataFrame:
        """Write ``df`` as UTF-8 CSV with a header and no byte-order mark."""
        options = {**CSV_OPTIONS, "maxRecordsPerFile": MAX_CSV_ROWS_PER_FILE}
        if gzip:
            options["compression"] = "gzip"
        self._writer(name, df).options(**options).csv(self.path(name))
        return read_saved_csv(df.sparkSession, self.path(name), df.schema)

    def bulk_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV, gzip-compressed if it has more than ``MAX_PLAIN_CSV_ROWS`` rows.

        The size check causes up to that many rows to be read twice, so ``df`` should come from
        stored or materialized tables.
        """
        exceeds_row_limit = bool(df.select().offset(MAX_PLAIN_CSV_ROWS).take(1))
        return self.csv(name, df, gzip=exceeds_row_limit)

    def parquet_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Write several named tables as Parquet concurrently."""
        partition_columns = partition_by or {}
        return map_tables_concurrently(
            lambda name, df: self.parquet(name, df, partition_columns.get(name, ())),
            tables,
        )

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        log.info("writing %s", self.path(name))
        if self.is_new or self._claim(df.sparkSession, name):
            return df.write
        return df.write.mode("overwrite").option("partitionOverwriteMode", "static")

    def _claim(self, spark: SparkSession, name: str) -> bool:
        """Return whether the table's path is unused, creating an ownership marker if so.

        Raises ``ConfigError`` if the path exists without a marker.
        """
        parent, _, basename = self.path(name).rpartition("/")
        marker_path = f"{parent}/.{basename}.panelwright"
        if not exists(spark, self.path(name)):
            touch(spark, marker_path)
            return True
        if not exists(spark, marker_path):
            raise ConfigError(
                f"{self.path(name)} exists and is no output of an earlier run"
            )
        return False
