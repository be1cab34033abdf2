"""Configuration classes and TOML loading for the build and analysis jobs."""

from __future__ import annotations

import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, TypeVar

from panelwright.errors import ConfigError
from panelwright.operators.filters import Comparison
from panelwright.sources.catalog import DEFAULT_CATALOG, CatalogEntry
from panelwright.sources.schemas import INDICATORS, OUTCOMES, SHEET_SUFFIXES
from panelwright.sources.tables import SHEET_PATTERNS, get_table_pattern

log = logging.getLogger(__name__)

Settings = TypeVar("Settings")

# Maps final dataset columns to analysis variable names.
VARIABLE_NAMES = {
    "obs_agg": "policy_intensity",
    "obs_bin": "policy_binary",
    "credit_gap_trend_hp_filter": "crg",
    "total_credit_private_non_financial_sector_all_sector": "crnf",
    "debt_service_ratio_private_non_financial_sector": "dsr",
    "residential_property_price_yoy_changes_pct": "rpp",
    "commercial_property_price_average_index": "cpp",
    "effective_exchange_rate_real": "reer",
    "central_bank_policy_rate_quarterly_max": "cbpol",
    "year_quarter": "period",
    "classification": "income_level",
    "advanced": "advanced_economy",
    "emerging": "emerging_economy",
}

# Descriptive columns that are kept in the sample but not used as regressors.
CONTROLS = (
    "country_code",
    "period",
    "country_name",
    "income_level",
    "region",
    "eu_member",
    "g20_member",
    "policy_tool",
    "advanced_economy",
    "emerging_economy",
)

SCOPE_FIELDS = ("name", "iso2", "classification", "region", "eu_member", "g20_member")

# Country scope used when the caller does not provide one.
DEFAULT_SCOPE = {
    iso3: dict(zip(SCOPE_FIELDS, values, strict=True))
    for iso3, *values in (
        ("QZZ", "Quazel, Republic of", "QZ", "AE", "Northreach", True, True),
        ("XNA", "São Nalu", "NA", "EMDE", "Amber Coast & Isles", False, True),
        ("XNO", "Norvel", "NO", "AE", "Höhenland", False, False),
    )
}


@dataclass(frozen=True)
class Country:
    """A country in the study scope."""

    iso3: str
    country_name: str
    iso2: str
    classification: str | None = None
    region: str | None = None
    eu_member: bool | None = None
    g20_member: bool | None = None


def parse_countries(scope: Mapping[str, Mapping[str, Any]]) -> list[Country]:
    """Parse countries from a mapping keyed by ISO3 code. All ``SCOPE_FIELDS`` are required."""
    if not scope:
        raise ConfigError("the configured scope is empty")
    for iso3, entry in scope.items():
        if missing_fields := [name for name in SCOPE_FIELDS if entry.get(name) is None]:
            raise ConfigError(
                f"the scope's entry {iso3} lacks {', '.join(missing_fields)}"
            )
    return [
        Country(iso3, *map(entry.get, SCOPE_FIELDS)) for iso3, entry in scope.items()
    ]


@dataclass(frozen=True)
class BuildConfig:
    """Input and output configuration for the build job.

    Patterns and paths are relative to ``input_dir``. ``sheet`` selects whether the dataset counts
    tightening or loosening actions. If set, ``countries`` defines the scope and ``scope_pattern``
    is ignored. If ``output_dir`` is unset, each run writes to a new directory under the session's
    shared directory.
    """

    input_dir: str
    output_dir: str | None = None
    sheet: str = "tightening"
    tightening_pattern: str = SHEET_PATTERNS["tightening"]
    loosening_pattern: str = SHEET_PATTERNS["loosening"]
    scope_pattern: str = get_table_pattern("country_scope")
    sources: Sequence[CatalogEntry] = DEFAULT_CATALOG
    countries: Sequence[Country] = ()

    def __post_init__(self) -> None:
        if self.sheet not in SHEET_SUFFIXES:
            raise ConfigError(f"sheet must be one of {', '.join(SHEET_SUFFIXES)}")

    @property
    def sheet_patterns(self) -> dict[str, str]:
        return {
            "tightening": self.tightening_pattern,
            "loosening": self.loosening_pattern,
        }


@dataclass(frozen=True)
class AnalysisConfig:
    """Variables and filter thresholds for the analysis.

    An empty period bound, ``min_rows_per_country=0`` or ``max_missing_ratio=1`` disables the
    corresponding filter.
    """

    renames: Mapping[str, str] = field(default_factory=VARIABLE_NAMES.copy)
    indicators: Sequence[str] = INDICATORS
    controls: Sequence[str] = CONTROLS
    first_period: str | None = "1990-Q1"
    last_period: str | None = "2023-Q4"
    period_comparison: Comparison = "text"
    min_rows_per_country: int = 8
    max_missing_ratio: float = 0.3
    max_correlation: float = 0.8
    outlier_threshold: float = 3.0

    def __post_init__(self) -> None:
        for name in ("max_missing_ratio", "max_correlation"):
            if not 0 <= getattr(self, name) <= 1:
                raise ConfigError(f"{name} must lie between 0 and 1")
        if len(set(self.variables)) < len(self.variables):
            raise ConfigError("a variable is listed twice")
        for bound in filter(None, (self.first_period, self.last_period)):
            if self.period_comparison == "text" and "-" not in bound:
                log.warning(
                    "as text, the bound %s doesn't sort among periods like 1990-Q1",
                    bound,
                )

    @property
    def numeric_variables(self) -> list[str]:
        return [*OUTCOMES, *self.indicators]

    @property
    def variables(self) -> list[str]:
        """The columns of the sample, in order."""
        return [*self.numeric_variables, *self.controls]


DEFAULT_ANALYSIS = AnalysisConfig()


def load_config(path: str) -> tuple[BuildConfig | None, AnalysisConfig]:
    """Read the optional ``[build]`` and ``[analysis]`` sections of a TOML file."""
    try:
        with open(path, "rb") as file:
            sections = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    if unknown_sections := sorted(set(sections) - {"build", "analysis"}):
        raise ConfigError(f"unknown sections in {path}: {', '.join(unknown_sections)}")
    analysis_section = sections.get("analysis", {})
    analysis_config = _parse_settings(
        AnalysisConfig,
        analysis_section
        | {"renames": _merge_column_renames(analysis_section.get("renames", {}))},
    )
    if "build" not in sections:
        return None, analysis_config
    build_section = dict(sections["build"])
    for name, entry_cls in (("sources", CatalogEntry), ("countries", Country)):
        if name in build_section:
            build_section[name] = [
                _parse_settings(entry_cls, entry) for entry in build_section[name]
            ]
    return _parse_settings(BuildConfig, build_section), analysis_config


def _merge_column_renames(overrides: Mapping[str, str]) -> dict[str, str]:
    """Merge overrides into the default renames, dropping defaults whose target name is reused."""
    defaults = {
        column: name
        for column, name in VARIABLE_NAMES.items()
        if name not in overrides.values()
    }
    return {**defaults, **overrides}


def _parse_settings(
    settings_cls: type[Settings], values: Mapping[str, Any]
) -> Settings:
    tuple_values = {
        name: tuple(value) for name, value in values.items() if isinstance(value, list)
    }
    try:
        return settings_cls(**{**values, **tuple_values})
    except TypeError as error:
        raise ConfigError(str(error)) from error
