"""Jobs that process the monthly sheets of policy tightening and loosening actions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.registry import job
from panelwright.operators.columns import fill_nulls_with_zero
from panelwright.operators.merge import union_with_source_label
from panelwright.plans import policy, scope
from panelwright.runtime import (
    map_concurrently,
    materialize,
    repartition_small_scan,
    run_concurrently,
)
from panelwright.sources.files import resolve_path
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.schemas import build_sheet_schema
from panelwright.sources.tables import (
    SHEET_PATTERNS,
    read_raw_table,
    read_sheet,
    read_sheets,
    read_table,
)

log = logging.getLogger(__name__)


@job
def load_policy_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each sheet as CSV with nulls filled with 0 and return their union in a common schema.

    No other cleaning is applied: duplicates and invalid dates are retained to match the source.
    """
    writer = OutputWriter.of(spark, "sheets", output_dir)

    def save_and_normalize(name: str, sheet_df: DataFrame) -> DataFrame:
        if sheet_df.isEmpty():
            log.warning("the %s sheet is empty", name)
        writer.csv(f"sheets/policy_{name}", fill_nulls_with_zero(sheet_df))
        return policy.normalize_and_fill_sheet(sheet_df)

    return union_with_source_label(
        "sheet",
        map_concurrently(spark, save_and_normalize, read_sheets(spark, data_dir)),
    )


@job
def validate_policy_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates, null country codes, blank cells and duplicate months per sheet.

    These counts indicate how reliable the quarterly aggregation is: it drops invalid dates, groups
    null codes under code 0, treats blank cells as 0 and sums duplicate months.
    """
    sheets = map_concurrently(
        spark,
        lambda name, pattern: read_raw_table(
            spark, resolve_path(data_dir, pattern), build_sheet_schema(name)
        ),
        SHEET_PATTERNS,
    )
    return policy.validation_report(sheets)


@job
def tool_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheet rows whose stated total differs from the sum of their main tool counts.

    The panels ignore the total, so no downstream step can use it to detect data entry errors.
    """
    return policy.find_total_mismatches(read_sheets(spark, data_dir))


@job
def quarter_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month key, quarter keys and quarter end for each date in the tightening sheet.

    Invalid dates are included, with null keys and the number of affected rows.
    """
    return policy.build_calendar_keys(read_sheet(spark, data_dir, "tightening"))


@job
def policy_actions_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the tightening sheet to one row per country, month and count column.

    Retains all values, including zeros, the stated total and invalid months (labelled ``Q?``).
    """
    return policy.unpivot_monthly_actions(
        repartition_small_scan(read_sheet(spark, data_dir, "tightening"))
    )


@job
def tool_subcategories_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot monthly tightenings, with separate columns for the main tool and subcategory.

    Rows with a null subcategory hold the count for the main tool itself.
    """
    actions_df = policy.unpivot_actions_by_subcategory(
        repartition_small_scan(read_sheet(spark, data_dir, "tightening"))
    )
    return actions_df.withColumnRenamed("obs", "obs_tightening")


@job
def tightening_quarterly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save tightenings per country, tool and quarter as CSV and quarantine rows with invalid dates.

    ``obs_agg`` is the total action count and ``obs_bin`` is the monthly maximum. Quarters with no
    actions are included because the models require them.
    """
    sheet_df = read_sheet(spark, data_dir, "tightening")
    policy.validate_sheet("tightening", sheet_df)
    writer = OutputWriter.of(spark, "tightening", output_dir)
    actions, _ = run_concurrently(
        spark,
        lambda: policy.aggregate_quarterly_actions(sheet_df).then(materialize),
        lambda: writer.parquet(
            "rejected/policy_tightening", policy.find_invalid_date_rows(sheet_df)
        ),
    )
    writer.bulk_csv("tightening_panel", actions.by_tool())
    return actions.by_tool()


@job
def loosening_quarterly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count loosenings per country, tool and quarter and quarantine rows with invalid dates.

    Uses the same measures as the tightening panel. ``quarter_end`` holds the last day of the
    quarter, for use as a date join key.
    """
    sheet_df = read_sheet(spark, data_dir, "loosening")
    policy.validate_sheet("loosening", sheet_df)
    writer = OutputWriter.of(spark, "loosening", output_dir)
    writer.parquet("rejected/policy_loosening", policy.find_invalid_date_rows(sheet_df))
    panel_df = policy.aggregate_quarterly_actions(
        sheet_df, [*policy.PANEL_KEYS, "quarter_end"]
    ).by_tool()
    return panel_df.select(*policy.PANEL_KEYS, *policy.MEASURES, "quarter_end")


@job
def main_tools_quarterly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the main tools' quarterly totals and monthly maxima as two CSV tables.

    Subcategories are excluded to avoid double counting. Quarters use the format ``2005Q3``.
    """
    keys = ["iso2", "policy_tool", "year_quarter"]
    measure_by_table = {
        "main_tool_totals": "obs_tightening_aggregated",
        "main_tool_maxima": "obs_tightening_binary",
    }
    actions = policy.aggregate_quarterly_actions(
        read_sheet(spark, data_dir, "tightening"),
        policy.CODE_KEYS,
        policy.main_tools,
        separator="",
    )
    panel_df = (
        actions.then(materialize).by_tool().toDF(*keys, *measure_by_table.values())
    )
    writer = OutputWriter.of(spark, "main-tools", output_dir)
    map_concurrently(
        spark,
        lambda name, measure: writer.csv(name, panel_df.select(*keys, measure)),
        measure_by_table,
    )
    return panel_df


@job
def net_policy_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tightenings minus loosenings of the main tools per country and quarter.

    A positive ``net_stance`` indicates net tightening. The tightening or loosening count is null if
    its sheet has no row for the quarter.
    """
    return policy.compute_net_stance(**read_sheets(spark, data_dir))


@job
def policy_activity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly tightenings by region and income class for the countries in scope.

    The active country count distinguishes widespread tightening from one country acting repeatedly.
    """
    sheet_df = read_sheet(spark, data_dir, "tightening")
    countries_df = read_table(spark, data_dir, "country_scope")
    return scope.activity_by_group(sheet_df, countries_df).withColumnRenamed(
        "actions", "tightenings"
    )


@job
def scope_country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries that the final dataset will contain, without building it.

    In-scope countries are excluded if they have no row with a valid date in the tightening sheet.
    """
    sheet_df = read_sheet(spark, data_dir, "tightening")
    countries_df = read_table(spark, data_dir, "country_scope")
    return scope.covered_countries(sheet_df, countries_df)
