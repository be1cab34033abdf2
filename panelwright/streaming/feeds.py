"""Streaming source for landing directories, with upsert and append sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelwright.errors import ConfigError
from panelwright.runtime import settings, create_small_dataframe
from panelwright.session import get_stream_defaults
from panelwright.sources.files import exists
from panelwright.sources.keyed_table import VersionedTable
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.schemas import SCHEMAS


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries and a callable that reads its current output."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, stop them all."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop all queries. Restarting with the same directory resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutputConfig:
    """Output location, checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"5 minutes"``, the job processes available files and stops.
    """

    outputs: OutputWriter
    interval: str | None = None

    def keep_current(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> RunningJob:
        """Upsert the changed rows of a streaming aggregate after each micro-batch.

        The batch ID is used as the table version, which makes replays idempotent.
        """
        spark = aggregate_df.sparkSession
        output_dir = self.outputs.path(name)
        table = VersionedTable(spark, output_dir, keys)
        if table.version() is not None and not exists(spark, self._progress(name)):
            # Without the checkpoint, batch IDs restart at 0 and would be skipped as replays.
            raise ConfigError(
                f"{output_dir} holds a result, but the job's progress folder is gone"
            )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.update(batch_df, version=batch_id):
                # Spark commits a batch's state only if the batch is fully evaluated.
                batch_df.write.format("noop").mode("append").save()

        def read_result() -> DataFrame:
            is_new = table.version() is None
            return (
                create_small_dataframe(spark, [], aggregate_df.schema)
                if is_new
                else table.read()
            )

        with settings(spark, get_stream_defaults(spark)):
            query = (
                self._writer(name, aggregate_df)
                .outputMode("update")
                .foreachBatch(upsert_batch)
                .start()
            )
        return RunningJob([query], read_result)

    def append(self, name: str, stream_df: DataFrame) -> RunningJob:
        """Append each micro-batch to a Parquet directory with exactly-once semantics."""
        spark = stream_df.sparkSession
        output_dir = self.outputs.path(name)
        query = self._writer(name, stream_df).format("parquet").start(output_dir)
        return RunningJob(
            [query], lambda: spark.read.schema(stream_df.schema).parquet(output_dir)
        )

    def _writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self._progress(name)
        )
        return writer.trigger(**trigger)

    def _progress(self, name: str) -> str:
        return self.outputs.path(f"progress/{name}")
