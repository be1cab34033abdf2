"""Schemas for all input tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_fields(data_type: DataType, names: Iterable[str]) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


@dataclass(frozen=True)
class SourceLayout:
    """The columns of a long-format statistical source, with one row per series and period.

    All columns are strings so that codes such as ``770`` or ``NA`` aren't parsed as numbers or
    nulls. Values are converted later using the library's own parsing rules.
    """

    country: str
    series: tuple[str, ...]
    attributes: tuple[str, ...] = ("obs_comment",)

    @property
    def codes(self) -> tuple[str, ...]:
        """The key columns that identify a series within a country."""
        return tuple(name for name in self.series if name != self.country)

    @property
    def schema(self) -> StructType:
        names = (*self.series, "time_period", "obs_value", *self.attributes)
        return StructType(_build_fields(StringType(), names))


SOURCES = {
    "credit_gap": SourceLayout("borrowers_cty", ("borrowers_cty", "cg_dtype")),
    "total_credit": SourceLayout(
        "borrowers_cty",
        (
            "borrowers_cty",
            "tc_borrowers",
            "tc_lenders",
            "valuation",
            "unit_type",
            "tc_adjust",
        ),
    ),
    "debt_service_ratio": SourceLayout(
        "borrowers_cty", ("borrowers_cty", "dsr_borrowers")
    ),
    "residential_property_price": SourceLayout(
        "ref_area", ("ref_area", "value_type", "unit_measure")
    ),
    "commercial_property_price": SourceLayout(
        "ref_area",
        (
            "freq",
            "ref_area",
            "covered_area",
            "re_type",
            "compiling_org",
            "priced_unit",
            "unit_measure",
        ),
    ),
    "effective_exchange_rate": SourceLayout(
        "ref_area", ("freq", "eer_type", "eer_basket", "ref_area")
    ),
    "central_bank_policy_rate": SourceLayout(
        "ref_area", ("freq", "ref_area"), ("obs_status", "obs_comment")
    ),
}

# Maps each policy sheet to the suffix of its count columns.
SHEET_SUFFIXES = {"tightening": "_t", "loosening": "_l"}

SHEET_ID_SCHEMA = StructType(
    [
        *_build_fields(StringType(), ("country", "iso2", "iso3")),
        StructField("ifscode", LongType()),
        *_build_fields(IntegerType(), ("ae", "emde", "obs_year", "obs_month")),
    ]
)

# The count columns of a sheet: each main tool followed by its subcategories, then their total.
SHEET_TOTAL_COLUMN = "sum_17"
SHEET_COUNT_COLUMNS = (
    *("ccb", "conservation"),
    *("capital", "capital_gen", "capital_hh", "capital_corp", "capital_fx"),
    *("lvr", "llp"),
    *("lcg", "lcg_gen", "lcg_hh", "lcg_corp"),
    *("loanr", "loanr_hh", "loanr_corp"),
    *("lfc", "ltv", "dsti", "tax", "liquidity", "ltd", "lfx"),
    *("rr", "rr_fcd"),
    *("sifi", "ot", SHEET_TOTAL_COLUMN),
)


def build_sheet_schema(sheet: str) -> StructType:
    """Build the wide-format schema of the monthly ``tightening`` or ``loosening`` sheet."""
    count_columns = (name + SHEET_SUFFIXES[sheet] for name in SHEET_COUNT_COLUMNS)
    return StructType([*SHEET_ID_SCHEMA, *_build_fields(IntegerType(), count_columns)])


COUNTRY_SCOPE_SCHEMA = StructType(
    [
        *_build_fields(
            StringType(), ("iso3", "country_name", "iso2", "classification", "region")
        ),
        *_build_fields(BooleanType(), ("eu_member", "g20_member")),
    ]
)

SOURCE_DOWNLOADS_SCHEMA = StructType(
    [
        StructField("download_id", LongType()),
        *_build_fields(StringType(), ("dataset", "url", "filename")),
        StructField("fetched_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

OUTCOMES = ("policy_intensity", "policy_binary")
INDICATORS = ("crg", "crnf", "dsr", "rpp", "cpp", "reer", "cbpol")

ANALYSIS_PANEL_SCHEMA = StructType(
    [
        *_build_fields(StringType(), ("country_code", "period", "policy_tool")),
        *_build_fields(DoubleType(), (*OUTCOMES, *INDICATORS)),
        *_build_fields(StringType(), ("country_name", "income_level", "region")),
        *_build_fields(BooleanType(), ("eu_member", "g20_member")),
        *_build_fields(IntegerType(), ("advanced_economy", "emerging_economy")),
    ]
)

SCHEMAS = {
    **{name: layout.schema for name, layout in SOURCES.items()},
    **{f"policy_{sheet}": build_sheet_schema(sheet) for sheet in SHEET_SUFFIXES},
    "country_scope": COUNTRY_SCOPE_SCHEMA,
    "source_downloads": SOURCE_DOWNLOADS_SCHEMA,
    "analysis_panel": ANALYSIS_PANEL_SCHEMA,
}

# Maps header names in publishers' CSV files to the column names used in these schemas.
HEADER_ALIASES = {"year": "obs_year", "month": "obs_month", "value": "value_type"}
