"""Scratch storage for intermediate tables passed between the steps of a job."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from panelwright.runtime import parallelism, unique_run_path, settings
from panelwright.sources.files import get_filesystem_and_path

# A step's shuffle files aren't needed once it is saved, so executors can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Values repeat in long runs, so the default 20,000-row page is too small to compress well.
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 9,
    "parquet.page.row.count.limit": 200_000,
}


def minimize_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable high Parquet compression and shuffle file cleanup after each action."""
    return settings(spark, _SHUFFLE_CLEANUP_CONF | _PARQUET_COMPRESSION_CONF)


def save_step(
    df: DataFrame, path: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**(options or {})).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDirectory:
    """A unique directory in the session's shared storage for the intermediate tables of one run.

    Saved tables survive executor loss, truncate lineage, and give the optimizer size statistics.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = unique_run_path(spark, job)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def save(
        self, df: DataFrame, options: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Write ``df`` to the scratch directory and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        saved_df = save_step(df, path, options)
        self._paths[saved_df] = path
        return saved_df

    def save_sorted(
        self,
        df: DataFrame,
        sort_keys: Sequence[str],
        rows_per_file: int,
        n_passes: int = 1,
    ) -> DataFrame:
        """Like :meth:`save`, but range-partition the rows into sorted files, at least one per core.

        ``df`` is saved before sorting, so its shuffle files are deleted before the sort adds more.
        Each pass processes one hash bucket of the first sort key, so the sort and any join on that
        key shuffle only that bucket.
        """
        hash_bucket = pmod(xxhash64(sort_keys[0]), n_passes)
        table_dir = f"{self._folder}/{next(self._numbers)}"
        paths = [f"{table_dir}/{bucket_id}" for bucket_id in range(n_passes)]
        for bucket_id, path in enumerate(paths):
            bucket_df = self.save(df.where(hash_bucket == bucket_id))
            n_files = max(
                parallelism(self._spark), math.ceil(bucket_df.count() / rows_per_file)
            )
            save_step(
                bucket_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
                    *sort_keys
                ),
                path,
            )
            self.release(bucket_df)
        saved_df = df.sparkSession.read.schema(df.schema).parquet(*paths)
        self._paths[saved_df] = table_dir
        return saved_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables saved by this instance. The tables must not be read again."""
        for table in tables:
            file_system, path = get_filesystem_and_path(
                self._spark, self._paths.pop(table)
            )
            file_system.delete(path, True)

    def release_all(self) -> None:
        """Delete all remaining tables saved by this instance."""
        self.release(*self._paths)
