"""Runtime helpers for shared storage, concurrent Spark actions and small DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.errors import ConfigError, TooManyValuesError

Key = TypeVar("Key")
Value = TypeVar("Value")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16

# Keep enough partitions for a cluster that is still scaling up when a job starts.
_MIN_COALESCED_PARTITIONS = 1000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    Clusters configure it with ``spark.checkpoint.dir``. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_run_path(spark: SparkSession, job: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return (
        f"{shared_folder(spark).rstrip('/')}/panelwright/{job}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def parallelism(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work or a fan-out.

    A small file has few row groups, and each is read by one task regardless of split size. A scan
    with more partitions than cores, as any large table has, is not shuffled.
    """
    n_cores = parallelism(df.sparkSession)
    return df if df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def coalesce_large_scan(df: DataFrame) -> DataFrame:
    """Cap the partition count of a large scan, for aggregates that build a large sketch per task.

    A single task merges all the sketches, so the cap makes their number scale with cluster size
    rather than data size. No shuffle is needed, and scans within the cap are returned unchanged.
    """
    max_partitions = max(_MIN_COALESCED_PARTITIONS, 2 * parallelism(df.sparkSession))
    return (
        df.coalesce(max_partitions)
        if df.rdd.getNumPartitions() > max_partitions
        else df
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so no writes are left running.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(min(len(actions), at_once)) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Key, Value], Result],
    items: Mapping[Key, Value],
) -> dict[Key, Result]:
    """Call ``action(key, value)`` concurrently for each item and return the results by key."""
    results = run_concurrently(
        spark, *(partial(action, key, value) for key, value in items.items())
    )
    return dict(zip(items, results, strict=True))


def map_tables_concurrently(
    action: Callable[[Key, DataFrame], Result], tables: Mapping[Key, DataFrame]
) -> dict[Key, Result]:
    """Call ``action(name, table)`` concurrently for each table, using the tables' session."""
    return (
        map_concurrently(next(iter(tables.values())).sparkSession, action, tables)
        if tables
        else {}
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising an error instead of truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyValuesError(f"more than {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Convert a few Python rows to a DataFrame with known size statistics. NaN becomes null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    rows = list(rows)
    columns = [
        pa.array([row[position] for row in rows], field.type, from_pandas=True)
        for position, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), schema)
