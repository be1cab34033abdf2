"""Jobs that ingest downloaded responses and apply the data revisions they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.registry import job
from panelwright.plans.downloads import all_records, ingest
from panelwright.plans.revisions import refresh_policy_rates, upsert_credit_gap
from panelwright.runtime import repartition_small_scan
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.tables import read_table, read_tables


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "source_downloads"))


@job
def ingest_source_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write records of valid downloads by dataset, quarantine the rest, and report each status.

    Failed fetches and error pages do not abort the load. It fails only if no download is usable.
    """
    return ingest(
        _read_downloads(spark, data_dir), OutputWriter.of(spark, "ingest", output_dir)
    )


@job
def concat_download_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV records of all successful downloads, matching columns by header name.

    Columns and their order vary between responses. Values remain strings, and lines with the
    wrong number of fields are dropped.
    """
    return all_records(_read_downloads(spark, data_dir))


@job
def upsert_credit_gap_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest downloaded values into the stored credit-to-GDP observations.

    ``change_type`` marks each row as kept, updated or inserted, and ``download_id`` identifies the
    source of its value. Reuse the same ``output_dir`` to apply further downloads incrementally.
    """
    source_df, downloads_df = read_tables(
        spark, data_dir, ["credit_gap", "source_downloads"]
    ).values()
    return upsert_credit_gap(
        source_df, downloads_df, OutputWriter.of(spark, "revisions", output_dir)
    )


@job
def refresh_policy_rate_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored policy rate panel for raised, lowered, new and withdrawn monthly rates.

    ``previous_max`` is the value before any revision. A quarter is deleted if all its months were
    withdrawn. Reuse the same ``output_dir`` to apply further downloads incrementally.
    """
    table_names = ["central_bank_policy_rate", "source_downloads"]
    source_df, downloads_df = read_tables(spark, data_dir, table_names).values()
    return refresh_policy_rates(
        source_df, downloads_df, OutputWriter.of(spark, "revisions", output_dir)
    )
