"""Transform each raw statistical source into a panel with one row per country and quarter.

Every panel is one filter and one aggregation. The filters use raw codes, so they are pushed down
to the scan. All panels share the same partitioning, so merging them needs no further shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from panelwright.errors import EmptyInputError
from panelwright.functions.labels import decode
from panelwright.functions.numbers import to_number
from panelwright.functions.periods import (
    is_month_key,
    month_from_key,
    month_key_to_quarter,
)
from panelwright.operators.columns import require_columns
from panelwright.operators.filters import drop_incomplete_rows
from panelwright.operators.merge import (
    JoinType,
    union_with_source_label,
    merge_by_join_types,
    merge_panels,
)
from panelwright.operators.reshape import aggregate_columns, unique_value_sql
from panelwright.plans import codes
from panelwright.runtime import (
    MAX_CONCURRENT_ACTIONS,
    map_tables_concurrently,
    run_concurrently,
)
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.schemas import SOURCES

log = logging.getLogger(__name__)

PANEL_KEYS = ("country", "year_quarter")


@dataclass(frozen=True)
class PanelSpec:
    """Specification for building a panel from one source.

    ``keep`` is a SQL predicate on the raw rows. ``measures`` maps each value column of the panel
    to a SQL aggregate over the rows that :meth:`observations` returns for a country and quarter.
    """

    source: str
    code_columns: tuple[str, ...]
    measures: Mapping[str, str]
    keep: str = "true"
    monthly: bool = False

    def check(self, source: DataFrame) -> None:
        """Raise if the source is missing a required column."""
        required = [
            SOURCES[self.source].country,
            *self.code_columns,
            "time_period",
            "obs_value",
        ]
        require_columns(source, required, self.source)

    def observations(self, source: DataFrame) -> DataFrame:
        """Filter the source and add the panel keys and ``value`` (0 if missing or non-numeric)."""
        self.check(source)
        country_column = SOURCES[self.source].country
        rows = drop_incomplete_rows(
            source.where(self.keep), [country_column, "time_period"]
        )
        derived = {"country": col(country_column), "number": to_number("obs_value")}
        if self.monthly:
            rows = rows.where(is_month_key("time_period"))
            derived["year_quarter"] = month_key_to_quarter("time_period")
            derived["month_of_quarter"] = (month_from_key("time_period") - 1) % 3 + 1
        else:
            derived["year_quarter"] = col("time_period")
        return rows.withColumns(derived).withColumn(
            "value", expr("coalesce(number, 0D)")
        )

    def panel(self, source: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate by country and quarter, placing ``extra_aggs`` before the value columns."""
        measures = [
            expr(aggregate).alias(name) for name, aggregate in self.measures.items()
        ]
        return (
            self.observations(source).groupBy(*PANEL_KEYS).agg(*extra_aggs, *measures)
        )

    def malformed(self, source: DataFrame) -> DataFrame:
        """Return the rows of a monthly source that match ``keep`` but have an invalid month key."""
        return source.where(self.keep).where(~is_month_key("time_period"))


def _build_pivot_aggregates(
    pivot_column: str, labels: Mapping[str, str], suffix: str = "", **filters: str
) -> dict[str, str]:
    """Build one strict (unique-value) pivot aggregate per label, sorted by label."""
    return {
        labels[code]
        + suffix: unique_value_sql("value", {pivot_column: code, **filters}, PANEL_KEYS)
        for code in sorted(labels, key=labels.get)
    }


def _quarterly_mean_sql(**filters: str) -> str:
    """Build SQL for the mean of a quarter's monthly values, counting duplicate months once."""
    months = [
        unique_value_sql("value", {**filters, "month_of_quarter": m}, PANEL_KEYS)
        for m in (1, 2, 3)
    ]
    total = " + ".join(f"coalesce({month}, 0D)" for month in months)
    count = " + ".join(f"int(isnotnull({month}))" for month in months)
    return f"try_divide({total}, {count})"


CREDIT_GAP = PanelSpec(
    "credit_gap",
    ("cg_dtype",),
    _build_pivot_aggregates("cg_dtype", codes.CREDIT_GAP_SERIES),
)

TOTAL_CREDIT = PanelSpec(
    "total_credit",
    ("tc_borrowers", "tc_lenders", "valuation", "unit_type", "tc_adjust"),
    {
        name: aggregate
        for lender, suffix in codes.LENDER_COLUMN_SUFFIXES.items()
        for name, aggregate in _build_pivot_aggregates(
            "tc_borrowers", codes.BORROWERS, suffix, tc_lenders=lender
        ).items()
    },
    # Percent of GDP, at market value, adjusted for breaks, lent by all sectors or by banks.
    keep="unit_type = '770' and valuation = 'M' and tc_adjust = 'A' and tc_lenders in ('A', 'B')",
)

DEBT_SERVICE = PanelSpec(
    "debt_service_ratio",
    ("dsr_borrowers",),
    _build_pivot_aggregates("dsr_borrowers", codes.DEBT_SERVICE_BORROWERS),
)

RESIDENTIAL_PRICES = PanelSpec(
    "residential_property_price",
    ("value_type", "unit_measure"),
    _build_pivot_aggregates("unit_measure", codes.HOUSE_PRICE_UNITS),
    # Real prices.
    keep="value_type = 'R'",
)

COMMERCIAL_PRICES = PanelSpec(
    "commercial_property_price",
    ("freq", "unit_measure"),
    {"average_index": "avg(value)"},
    # Quarterly series, including the many with a null unit.
    keep=f"freq = 'Q' and (unit_measure is null or unit_measure not in {codes.CURRENCY_UNITS})",
)

EXCHANGE_RATES = PanelSpec(
    "effective_exchange_rate",
    ("freq", "eer_type", "eer_basket"),
    {
        label: _quarterly_mean_sql(eer_type=code)
        for code, label in codes.PRICE_BASES.items()
    },
    # Monthly rates against the broad basket of currencies.
    keep="freq = 'M' and eer_basket = 'B'",
    monthly=True,
)

POLICY_RATES = PanelSpec(
    "central_bank_policy_rate",
    ("freq", "obs_status"),
    {"quarterly_max": "max(value)"},
    # Monthly rates not flagged as missing; a flagged row may still contain a numeric value.
    keep="freq = 'M' and (obs_status is null or obs_status <> 'M')",
    monthly=True,
)

PANEL_SPECS = {
    spec.source: spec
    for spec in (
        CREDIT_GAP,
        TOTAL_CREDIT,
        DEBT_SERVICE,
        RESIDENTIAL_PRICES,
        COMMERCIAL_PRICES,
        EXCHANGE_RATES,
        POLICY_RATES,
    )
}

# The writer method used to save panels: OutputWriter.parquet or OutputWriter.csv.
SaveFunction = Callable[[OutputWriter, str, DataFrame], DataFrame]


def build_panels(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the panel for each named source without saving it."""
    return map_tables_concurrently(
        lambda name, source: PANEL_SPECS[name].panel(source), sources
    )


def save_panel(
    treatment: PanelSpec,
    source: DataFrame,
    outputs: OutputWriter,
    save: SaveFunction = OutputWriter.parquet,
) -> DataFrame:
    """Save a panel, quarantine rows with a malformed month, and log the zero-filled value count."""
    name = treatment.source
    zero_fill_metrics = Observation()
    panel_with_counts = treatment.panel(
        source, expr("count_if(number is null) as n_zeroed")
    )
    panel = panel_with_counts.observe(
        zero_fill_metrics, F.sum("n_zeroed").alias("n")
    ).drop("n_zeroed")
    writes = [lambda: save(outputs, f"panels/{name}", panel)]
    if treatment.monthly:
        writes.append(
            lambda: outputs.parquet(f"rejected/{name}", treatment.malformed(source))
        )
    saved, *_ = run_concurrently(source.sparkSession, *writes)
    n_zeroed = zero_fill_metrics.get["n"] or 0
    level = logging.WARNING if n_zeroed else logging.INFO
    log.log(level, "%s: %d values were no number and became 0", name, n_zeroed)
    return saved


def save_panels(
    sources: Mapping[str, DataFrame],
    outputs: OutputWriter,
    save: SaveFunction = OutputWriter.parquet,
    max_concurrency: int = MAX_CONCURRENT_ACTIONS,
) -> dict[str, DataFrame]:
    """Save each source's panel, looking up its spec by name and skipping unknown sources."""
    for name in sorted(sources.keys() - PANEL_SPECS.keys()):
        log.warning("skipping source %s: no treatment is known for it", name)
    known_sources = {
        name: source for name, source in sources.items() if name in PANEL_SPECS
    }
    if not known_sources:
        raise EmptyInputError("none of the sources has a known treatment")
    spark = next(iter(known_sources.values())).sparkSession
    writes = (
        partial(save_panel, PANEL_SPECS[name], known_sources[name], outputs, save)
        for name in known_sources
    )
    return dict(
        zip(
            known_sources,
            run_concurrently(spark, *writes, at_once=max_concurrency),
            strict=True,
        )
    )


def merge_indicators(
    panels: Mapping[str, DataFrame], how: JoinType = "outer"
) -> DataFrame:
    """Join the panels, keyed by ``country_code`` and quarter to match the policy panel."""
    merged = merge_panels(panels, PANEL_KEYS, how, clean_keys=True)
    return merged.withColumnRenamed("country", "country_code")


def compare_merges(
    panels: Mapping[str, DataFrame], join_types: Sequence[JoinType]
) -> DataFrame:
    """Union the :func:`merge_indicators` results for each join type, labeled in ``merge_mode``."""
    merges = merge_by_join_types(panels, PANEL_KEYS, join_types, clean_keys=True)
    return union_with_source_label("merge_mode", merges).withColumnRenamed(
        "country", "country_code"
    )


def describe_panel(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, non-null count and sum of each value column, one row per column."""
    measures = {"n_rows": "count(*)", "n_filled": "count({0})", "value_sum": "sum({0})"}
    value_columns = [name for name in panel.columns if name not in keys]
    column_stats = aggregate_columns(panel, [], value_columns, "column_name", measures)
    return column_stats.selectExpr(
        "column_name", "bigint(n_rows)", "bigint(n_filled)", "double(value_sum)"
    )


def aggregate_prices_by_property_type(source: DataFrame) -> DataFrame:
    """Aggregate commercial property prices by country, property type and quarter."""
    require_columns(source, ["re_type"], COMMERCIAL_PRICES.source)
    rows = COMMERCIAL_PRICES.observations(source).where("re_type is not null")
    property_type = decode("re_type", codes.PROPERTY_TYPES).alias("real_estate_type")
    return rows.groupBy("country", property_type, "year_quarter").agg(
        F.count("*").alias("n_rows"), avg("value").alias("average_index")
    )
