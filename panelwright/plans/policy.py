"""Process wide monthly policy sheets: one row per country and month, one count column per tool."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when
from pyspark.sql.types import IntegerType, StructField, StructType

from panelwright.errors import EmptyInputError, SchemaError
from panelwright.functions.expressions import (
    array_of,
    as_column,
    literal,
    array_per_column,
    quoted,
    sum_of,
)
from panelwright.functions.missing import count_missing_per_row
from panelwright.functions.numbers import to_number
from panelwright.functions.periods import (
    is_valid_month,
    month_key,
    quarter_end,
    quarter_key,
    quarter_label,
)
from panelwright.operators.columns import (
    find_missing_columns,
    cast_to_schema,
    fill_nulls_with_zero,
    numeric_columns,
    find_existing_columns,
    rename_existing,
    require_columns,
    strip_suffixes,
)
from panelwright.operators.merge import union_tables, union_with_source_label
from panelwright.operators.reshape import melt, explode_labeled_arrays
from panelwright.sources.schemas import (
    SHEET_SUFFIXES,
    SHEET_ID_SCHEMA,
    SHEET_TOTAL_COLUMN,
)

log = logging.getLogger(__name__)

Sheets = Mapping[str, DataFrame]

# Maps a sheet's ID columns to their names in the output tables.
ID_NAMES = {
    "country": "country",
    "iso2": "country_code",
    "iso3": "country_code_iso3",
    "ifscode": "ifs_code",
    "ae": "advanced",
    "emde": "emerging",
    "obs_year": "year",
    "obs_month": "month",
}

# A tool's subcategories: households, firms, general, foreign exchange, foreign-currency deposits.
SUBCATEGORY_TOOL = re.compile(r"(?P<tool>\w+?)_(?P<subcategory>hh|corp|gen|fx|fcd)")

REQUIRED_COLUMNS = ("country", "obs_year", "obs_month")

# Grouping keys for the full and code-only panels. In the full panel, a change of country name or
# classification within a quarter produces separate rows.
PANEL_KEYS = (
    "country",
    "country_code",
    "policy_tool",
    "advanced",
    "emerging",
    "year",
    "year_quarter",
)
CODE_KEYS = ("country_code", "policy_tool", "year_quarter")

MEASURES = ("obs_agg", "obs_bin")
_SUFFIXES = tuple(SHEET_SUFFIXES.values())


def get_count_columns(sheet: DataFrame) -> list[str]:
    """Return the names of a sheet's tool and total columns, without their suffixes."""
    return [
        name.rpartition("_")[0] for name in sheet.columns if name.endswith(_SUFFIXES)
    ]


def tools(sheet: DataFrame) -> list[str]:
    """Return the main tools and their subcategories. Summing all of them double-counts actions."""
    return [name for name in get_count_columns(sheet) if name != SHEET_TOTAL_COLUMN]


def split_tool(name: str) -> tuple[str, str]:
    """Split a tool name into main tool and subcategory (empty for a main tool)."""
    match = SUBCATEGORY_TOOL.fullmatch(name)
    return (match["tool"], match["subcategory"]) if match else (name, "")


def main_tools(sheet: DataFrame) -> list[str]:
    """Return the top-level tools, excluding subcategories."""
    return [
        name for name, subcategory in map(split_tool, tools(sheet)) if not subcategory
    ]


def normalize_sheet(sheet: DataFrame) -> DataFrame:
    """Conform a sheet to the common schema: ID columns, then integer counts without suffixes."""
    count_fields = [
        StructField(name, IntegerType())
        for name in sheet.columns
        if name.endswith(_SUFFIXES)
    ]
    schema = StructType([*SHEET_ID_SCHEMA, *count_fields])
    conformed = cast_to_schema(sheet, schema).selectExpr(
        *map(quoted, find_existing_columns(sheet, schema.names))
    )
    return strip_suffixes(conformed, _SUFFIXES)


def normalize_and_fill_sheet(sheet: DataFrame) -> DataFrame:
    """Normalize a sheet and fill nulls with 0, since a blank cell means no action was taken."""
    return fill_nulls_with_zero(normalize_sheet(sheet))


def has_valid_date() -> Column:
    """Return a predicate for sheet rows with a valid year and month."""
    return is_valid_month("obs_year", "obs_month")


def find_invalid_date_rows(sheet: DataFrame) -> DataFrame:
    """Return rows with invalid dates unchanged, for correction. Quarterly tables exclude them."""
    return sheet.where(~has_valid_date())


def validate_sheet(name: str, sheet: DataFrame) -> None:
    """Raise if the sheet is missing required columns, has no tool columns, or is empty."""
    require_columns(
        sheet, [*REQUIRED_COLUMNS, "iso2", "ae", "emde"], f"the {name} sheet"
    )
    if not tools(sheet):
        raise SchemaError(f"the {name} sheet has no tool column")
    if sheet.isEmpty():
        raise EmptyInputError(f"the {name} sheet is empty")


def unpivot_monthly_actions(sheet: DataFrame) -> DataFrame:
    """Unpivot to one row per sheet row and count column, including the sheet's total column."""
    rows = rename_existing(normalize_and_fill_sheet(sheet), ID_NAMES)
    with_quarter = rows.withColumn("year_quarter", quarter_key("year", "month"))
    id_columns = [*find_existing_columns(rows, ID_NAMES.values()), "year_quarter"]
    return melt(
        with_quarter, id_columns, get_count_columns(sheet), "policy_tool", "obs"
    )


def unpivot_actions_by_subcategory(sheet: DataFrame) -> DataFrame:
    """Unpivot the tool columns, splitting e.g. ``rr_fcd`` into tool ``rr``, subcategory ``fcd``."""
    tool_names, subcategories = zip(*map(split_tool, tools(sheet)), strict=True)
    arrays_df = normalize_and_fill_sheet(sheet).select(
        "iso2",
        col("obs_year").alias("year"),
        col("obs_month").alias("month"),
        array_of(f"nullif({literal(name)}, '')" for name in subcategories).alias(
            "subcategory"
        ),
        array_per_column("{0}", tools(sheet)).alias("obs"),
    )
    cells = explode_labeled_arrays(
        arrays_df, "policy_tool", tool_names, ["subcategory", "obs"]
    )
    return cells.select("iso2", "year", "month", "policy_tool", "subcategory", "obs")


def extract_taken_actions(sheet: DataFrame) -> DataFrame:
    """Return one row per positive tool count, skipping sheet rows with invalid dates."""
    valid_rows = normalize_sheet(sheet).where(has_valid_date())
    monthly_rows = valid_rows.withColumns(
        {"country_code": col("iso2"), "year_month": month_key("obs_year", "obs_month")}
    )
    cells = melt(
        monthly_rows, ["country_code", "year_month"], tools(sheet), "policy_tool", "obs"
    )
    return cells.where("obs > 0")


@dataclass(frozen=True)
class QuarterlyActions:
    """Quarterly policy actions with one row per country and quarter and per-tool array columns.

    In ``folded``, ``obs_agg`` (total actions in the quarter) and ``obs_bin`` (maximum actions in
    one month) are arrays with one element per tool. Joins, checkpoints and streaming state use
    this representation, which has 1/27 of the rows; only the final output is exploded.
    """

    folded: DataFrame
    tools: Sequence[str]
    keys: Sequence[str]

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> QuarterlyActions:
        """Apply a tool-independent transformation, such as a join on country and quarter."""
        return QuarterlyActions(transform(self.folded), self.tools, self.keys)

    def by_tool(self) -> DataFrame:
        """Explode to one row per key and tool: the keys, both measures, then any extra columns."""
        leading_columns = [*self.keys, *MEASURES]
        extra_columns = [
            name for name in self.folded.columns if name not in leading_columns
        ]
        exploded = explode_labeled_arrays(
            self.folded, "policy_tool", self.tools, MEASURES
        )
        return exploded.selectExpr(*map(quoted, [*leading_columns, *extra_columns]))


def aggregate_quarterly_actions(
    sheet: DataFrame,
    keys: Sequence[str] = PANEL_KEYS,
    select_tools: Callable[[DataFrame], list[str]] = tools,
    separator: str = "-",
) -> QuarterlyActions:
    """Aggregate a sheet's rows with valid dates by quarter. Also supports streaming DataFrames.

    ``keys`` are ``policy_tool`` and any of the renamed ID columns, ``year_quarter`` and
    ``quarter_end``. ``separator`` is the delimiter between year and quarter in ``year_quarter``.
    """
    selected_tools = select_tools(sheet)
    monthly_rows = rename_existing(
        normalize_and_fill_sheet(sheet.where(has_valid_date())), ID_NAMES
    )
    with_quarter = monthly_rows.withColumn(
        "year_quarter", quarter_key("year", "month", separator)
    )
    if "quarter_end" in keys:
        with_quarter = with_quarter.withColumn(
            "quarter_end", quarter_end("year", "month")
        )
    arrays_df = with_quarter.groupBy(
        *(key for key in keys if key != "policy_tool")
    ).agg(
        array_per_column("sum({0})", selected_tools).alias("obs_agg"),
        array_per_column("max({0})", selected_tools).alias("obs_bin"),
    )
    return QuarterlyActions(arrays_df, selected_tools, keys)


def sum_main_tools(sheet: DataFrame) -> Column:
    """Build the row-wise sum of main tool counts, for use on the normalized sheet."""
    return sum_of(f"coalesce({quoted(name)}, 0)" for name in main_tools(sheet))


def compute_net_stance(tightening: DataFrame, loosening: DataFrame) -> DataFrame:
    """Compute tightenings minus loosenings per country and quarter.

    Where a sheet has no rows, its total is null and counts as 0 in ``net_stance``.
    """

    def select_row_totals(sheet: DataFrame, name: str) -> DataFrame:
        return normalize_and_fill_sheet(sheet.where(has_valid_date())).select(
            col("iso2").alias("country_code"),
            quarter_key("obs_year", "obs_month").alias("year_quarter"),
            sum_main_tools(sheet).alias(name),
        )

    combined = union_tables(
        [
            select_row_totals(tightening, "tightenings"),
            select_row_totals(loosening, "loosenings"),
        ]
    )
    return (
        combined.groupBy("country_code", "year_quarter")
        .agg(
            F.sum("tightenings").alias("tightenings"),
            F.sum("loosenings").alias("loosenings"),
        )
        .withColumn(
            "net_stance", expr("coalesce(tightenings, 0) - coalesce(loosenings, 0)")
        )
    )


def find_total_mismatches(sheets: Sheets) -> DataFrame:
    """Return the rows whose stated total differs from the sum of their main tools."""
    totals = {
        name: normalize_sheet(sheet).select(
            "iso2",
            "obs_year",
            "obs_month",
            expr(f"bigint(coalesce({SHEET_TOTAL_COLUMN}, 0)) as stated_total"),
            sum_main_tools(sheet).alias("main_total"),
        )
        for name, sheet in sheets.items()
    }
    mismatches = union_with_source_label("sheet", totals).where(
        "stated_total <> main_total"
    )
    return mismatches.withColumn("difference", expr("stated_total - main_total"))


def build_calendar_keys(sheet: DataFrame) -> DataFrame:
    """Derive calendar keys for each year and month in a sheet. Invalid dates get null keys."""
    date_columns = ("obs_year", "obs_month")
    return sheet.groupBy(*date_columns).agg(
        count("*").alias("n_rows"),
        quarter_label("obs_month").alias("quarter_label"),
        month_key(*date_columns).alias("year_month"),
        when(has_valid_date(), quarter_key(*date_columns)).alias("year_quarter"),
        when(has_valid_date(), quarter_key(*date_columns, separator="")).alias(
            "year_quarter_compact"
        ),
        quarter_end(*date_columns).alias("quarter_end"),
    )


def validation_report(sheets: Sheets) -> DataFrame:
    """Count each sheet's rows that would break or distort the aggregation, without raising."""
    return union_with_source_label(
        "sheet",
        {
            name: _compute_validation_metrics(name, sheet)
            for name, sheet in sheets.items()
        },
    )


def _compute_validation_metrics(name: str, sheet: DataFrame) -> DataFrame:
    for column in _find_non_numeric_columns(sheet):
        log.warning("the %s sheet's column %s is not numeric", name, column)

    missing_id_columns = {
        column: lit(None).cast(SHEET_ID_SCHEMA[column].dataType)
        for column in find_missing_columns(sheet, SHEET_ID_SCHEMA.names)
    }
    rows = normalize_sheet(sheet.withColumns(missing_id_columns))
    monthly_counts = (
        rows.groupBy("iso2", "obs_year", "obs_month")
        .agg(
            count("*").alias("n"),
            F.sum(count_missing_per_row(rows, get_count_columns(sheet))).alias(
                "blanks"
            ),
        )
        .withColumn("dated", has_valid_date())
    )
    has_valid_schema = not find_missing_columns(sheet, REQUIRED_COLUMNS) and bool(
        tools(sheet)
    )
    return monthly_counts.agg(
        expr("coalesce(sum(n), 0) as n_rows"),
        expr("coalesce(sum(n) filter (where not dated), 0) as n_bad_dates"),
        expr("coalesce(sum(n) filter (where iso2 is null), 0) as n_null_codes"),
        expr("coalesce(sum(blanks), 0) as n_blank_cells"),
        expr("count_if(n > 1 and dated and iso2 is not null) as n_repeated_months"),
        expr(f"count(*) > 0 and {has_valid_schema} as is_valid"),
    )


def _find_non_numeric_columns(sheet: DataFrame) -> list[str]:
    """Return date and count columns with non-numeric values. Numeric strings are normal for CSV."""
    expected_numeric = [
        c
        for c in sheet.columns
        if c in ("obs_year", "obs_month") or c.endswith(_SUFFIXES)
    ]
    if not (
        columns_to_check := [
            name for name in expected_numeric if name not in numeric_columns(sheet)
        ]
    ):
        return []
    parse_failure_flags = (
        bool_or(as_column(name).isNotNull() & to_number(name).isNull())
        for name in columns_to_check
    )
    return list(compress(columns_to_check, sheet.agg(*parse_failure_flags).first()))
