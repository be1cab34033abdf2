"""Default Spark settings for this workload and session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from panelwright.runtime import is_local, parallelism

SQL_DEFAULTS = {
    # Codes repeat and counts are mostly 0, so a row compresses to a few bytes in Parquet or in a
    # shuffle. Spark's default minimum sizes would give one task millions of rows while others idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Streaming state has one row per country and quarter, so store it on disk with RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for settings that neither the cluster nor the caller has configured."""
    defaults = _filter_unset_settings(
        spark, SQL_DEFAULTS | _get_partition_defaults(spark)
    )
    if _SHUFFLE_PARTITIONS_KEY in defaults and not is_local(spark):
        # Adaptive query execution coalesces small partitions but can't split those of an
        # aggregation, so start with many and let it reduce the count to fit the data size.
        defaults |= _filter_unset_settings(
            spark, {_INITIAL_PARTITIONS_KEY: max(4096, 16 * parallelism(spark))}
        )
    for key, value in defaults.items():
        spark.conf.set(key, value)
    return spark


def get_stream_defaults(spark: SparkSession) -> dict[str, str | int]:
    """Return defaults for the unset settings that a streaming query captures at startup."""
    return _filter_unset_settings(
        spark, STATE_DEFAULTS | _get_partition_defaults(spark)
    )


def _get_partition_defaults(spark: SparkSession) -> dict[str, int]:
    """Scale the number of shuffle partitions to the available cores.

    Spark's default of 200 is too high for one machine and too low for a large cluster.
    """
    n_cores = parallelism(spark)
    return {
        _SHUFFLE_PARTITIONS_KEY: n_cores if is_local(spark) else max(200, 4 * n_cores)
    }


def _filter_unset_settings(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> dict[str, str | int]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and resources come from ``spark-submit``."""
    startup_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    return apply_defaults(
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
