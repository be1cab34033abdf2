"""Incrementally apply newer releases to stored tables, writing only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from panelwright.functions.numbers import to_number
from panelwright.functions.periods import is_month_key, month_key_to_quarter
from panelwright.operators.aggregate import latest_per_key, roll_up
from panelwright.operators.filters import drop_incomplete_rows
from panelwright.operators.lookup import lookup_join
from panelwright.operators.merge import union_tables, join_panels
from panelwright.plans.downloads import RELEASE_ORDER, latest_revisions
from panelwright.plans.indicators import PANEL_KEYS, POLICY_RATES
from panelwright.runtime import materialize, run_concurrently
from panelwright.sources.keyed_table import DELETED, VersionedTable
from panelwright.sources.outputs import OutputWriter

CREDIT_GAP_KEYS = ("borrowers_cty", "cg_dtype", "time_period")
POLICY_RATE_KEYS = ("freq", "ref_area", "time_period")


def upsert_credit_gap(
    source: DataFrame, downloads: DataFrame, outputs: OutputWriter
) -> DataFrame:
    """Upsert newer releases into the observations table, initializing it from ``source`` if needed.

    Each row tracks the record it came from, so duplicate or older downloads never overwrite it,
    regardless of which run they arrive in.
    """
    spark = source.sparkSession
    table = VersionedTable(
        spark, outputs.path("credit_gap_observations"), CREDIT_GAP_KEYS
    )
    observations = drop_incomplete_rows(source, table.keys).groupBy(*table.keys)
    initial_snapshot = observations.agg(
        F.max(to_number("obs_value", fill=0)).alias("obs_value"),
        expr("cast(null as timestamp_ntz) as fetched_at"),
        expr("bigint(null) as download_id"),
        expr("int(null) as record_no"),
        expr("'kept' as change_type"),
    )
    _, revisions = run_concurrently(
        spark,
        lambda: table.update(initial_snapshot, version=0),
        lambda: materialize(
            latest_revisions(downloads, "credit_gap", table.keys, ["obs_value"])
        ),
    )
    in_initial_snapshot = col("stored.change_type").isin("kept", "updated")
    changes = _filter_newer_revisions(revisions, table.read(), table.keys).withColumns(
        {
            "obs_value": to_number("obs_value", fill=0),
            "change_type": when(in_initial_snapshot, "updated").otherwise("inserted"),
        }
    )
    table.update(changes.drop("stored"))
    return table.read().select(*table.keys, "obs_value", "download_id", "change_type")


def refresh_policy_rates(
    source: DataFrame, downloads: DataFrame, outputs: OutputWriter
) -> DataFrame:
    """Refresh the stored quarterly panel, initializing it from ``source`` if needed.

    A maximum can't be updated from the new values alone, since a release may lower or retract
    the highest one. Affected quarters are therefore recomputed from their monthly values, using
    a ledger of all releases so far. The ledger is updated before the panel, so if the job is
    interrupted between the two writes, rerunning the same call completes the refresh.
    """
    spark = source.sparkSession
    panel = VersionedTable(spark, outputs.path("policy_rate_panel"), PANEL_KEYS)
    ledger = VersionedTable(
        spark, outputs.path("policy_rate_releases"), POLICY_RATE_KEYS
    )
    initial_snapshot = POLICY_RATES.panel(source).withColumn(
        "previous_max", col("quarterly_max")
    )
    _, revisions = run_concurrently(
        spark,
        lambda: panel.update(initial_snapshot, version=0),
        lambda: _record_revisions(downloads, ledger),
    )

    affected_quarters = revisions.select(*_panel_key_columns())
    original_rates = source.withColumn("released", lit(False))
    revised_rates = ledger.read().withColumn("released", lit(True))
    monthly_rates = materialize(
        _filter_months_in_quarters(
            affected_quarters, union_tables([original_rates, revised_rates])
        ).distinct()
    )
    original_panel = POLICY_RATES.panel(monthly_rates.where("not released"))
    revised_panel = POLICY_RATES.panel(
        latest_per_key(monthly_rates, ledger.keys, ["released"])
    )
    combined = union_tables(
        [
            affected_quarters,
            revised_panel,
            original_panel.withColumnRenamed("quarterly_max", "previous_max"),
        ]
    )
    changes = roll_up(combined, PANEL_KEYS, F.max)
    panel.update(changes.withColumn(DELETED, col("quarterly_max").isNull()))
    return panel.read()


def _record_revisions(downloads: DataFrame, ledger: VersionedTable) -> DataFrame:
    """Upsert the monthly policy rate revisions into the ledger and return them."""
    value_columns = ["obs_value", "obs_status"]
    latest = latest_revisions(
        downloads, POLICY_RATES.source, ledger.keys, value_columns
    )
    revisions = materialize(
        latest.where("freq = 'M'").where(is_month_key("time_period"))
    )
    if ledger.version() is None:
        ledger.update(revisions)
    else:
        ledger.update(
            _filter_newer_revisions(revisions, ledger.read(), ledger.keys).drop(
                "stored"
            )
        )
    return revisions


def _filter_newer_revisions(
    revisions: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return revisions that have a new key or supersede the stored row, attached as ``stored``.

    The stored table is semi-joined to the revised keys first to avoid shuffling the whole table.
    """
    stored_struct = struct(
        *(name for name in stored.columns if name not in keys)
    ).alias("stored")
    affected = lookup_join(stored, revisions.select(*keys), keys, "left_semi")
    joined = join_panels(revisions, affected.select(*keys, stored_struct), keys, "left")
    stored_release = struct(*(f"stored.{name}" for name in RELEASE_ORDER))
    never_revised = col("stored.download_id").isNull()
    return joined.where(never_revised | (struct(*RELEASE_ORDER) > stored_release))


def _panel_key_columns() -> list[Column]:
    quarter = month_key_to_quarter("time_period")
    return [col("ref_area").alias("country"), quarter.alias("year_quarter")]


def _filter_months_in_quarters(quarters: DataFrame, rates: DataFrame) -> DataFrame:
    columns = [*POLICY_RATE_KEYS, "obs_value", "obs_status", "released"]
    monthly_rates = rates.where("freq = 'M'").select(*columns, *_panel_key_columns())
    return lookup_join(monthly_rates, quarters, PANEL_KEYS, "left_semi").select(
        *columns
    )
