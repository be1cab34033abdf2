"""Union tables by column name and join panels on their keys."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from panelwright.errors import ConfigError, EmptyInputError
from panelwright.functions.expressions import quoted
from panelwright.operators.columns import find_missing_columns, affix_value_columns
from panelwright.runtime import map_tables_concurrently

log = logging.getLogger(__name__)

JoinType = Literal["outer", "inner", "left", "right"]


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_label(
    label_col: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union named tables, prepending ``label_col`` with each row's source table name."""
    return union_tables(
        table.select(lit(name).alias(label_col), "*") for name, table in tables.items()
    )


def join_panels(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two potentially large tables with a sort-merge join, broadcasting neither.

    Without the hint, Spark would underestimate their sizes from the compressed files.
    """
    return left.join(right.hint("merge"), list(keys), how)


def merge_panels(
    panels: Mapping[str, DataFrame],
    keys: Sequence[str],
    how: JoinType = "outer",
    clean_keys: bool = False,
) -> DataFrame:
    """Merge named panels in order, prefixing each value column with its panel's name.

    Joins are null-safe. A panel that is empty or lacks the join keys is skipped with a warning;
    an empty one still contributes its columns, as nulls, so the output schema stays stable.

    Pass ``clean_keys`` if every panel's keys are unique and non-null. Each panel is then shuffled
    at most once, and not at all if it was just aggregated by these keys; an outer merge becomes
    one aggregation, whereas a chain of outer joins would reshuffle at every step.
    """
    return merge_by_join_types(panels, keys, [how], clean_keys)[how]


def merge_by_join_types(
    panels: Mapping[str, DataFrame],
    keys: Sequence[str],
    join_types: Sequence[JoinType],
    clean_keys: bool = False,
) -> dict[JoinType, DataFrame]:
    """Return the :func:`merge_panels` result for each join type, validating the panels once."""
    for how in join_types:
        if how not in get_args(JoinType):
            raise ConfigError(f"unknown kind of merge: {how!r}")
    if not keys:
        raise ConfigError("a merge needs at least one key")
    prefixed = _prefix_panels(panels, keys)
    non_empty = _drop_empty_panels(prefixed)
    if not non_empty:
        raise EmptyInputError("no panel is left to merge")

    available_columns = {name for panel in non_empty for name in panel.columns}
    value_exprs = [
        (
            quoted(name)
            if name in available_columns
            else f"cast(null as {dtype}) as {quoted(name)}"
        )
        for panel in prefixed.values()
        for name, dtype in panel.dtypes
        if name not in keys
    ]
    columns = [*map(quoted, keys), *value_exprs]
    return {
        how: _merged(non_empty, keys, how, clean_keys).selectExpr(*columns)
        for how in join_types
    }


def _merged(
    panels: Sequence[DataFrame], keys: Sequence[str], how: JoinType, clean_keys: bool
) -> DataFrame:
    if not clean_keys:
        return reduce(
            lambda left, right: _null_safe_join(left, right, keys, how), panels
        )
    if how == "outer":
        return _merge_via_union(panels, keys)
    return reduce(lambda left, right: join_panels(left, right, keys, how), panels)


def _prefix_panels(
    panels: Mapping[str, DataFrame], keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Prefix value columns with their panel's name, skipping panels that lack a join key.

    If prefixed names collide, the first column is kept.
    """
    prefixed, seen_columns = {}, set()
    for name, panel in panels.items():
        if missing_keys := find_missing_columns(panel, keys):
            log.warning(
                "skipping panel %s: it lacks the keys %s", name, ", ".join(missing_keys)
            )
            continue
        panel = affix_value_columns(panel, keys, prefix=f"{name}_")
        if duplicates := sorted(seen_columns.intersection(panel.columns)):
            log.warning(
                "dropping repeated columns of panel %s: %s", name, ", ".join(duplicates)
            )
            panel = panel.drop(*duplicates)
        seen_columns.update(column for column in panel.columns if column not in keys)
        prefixed[name] = panel
    return prefixed


def _drop_empty_panels(panels: Mapping[str, DataFrame]) -> list[DataFrame]:
    is_empty = map_tables_concurrently(lambda _, panel: panel.isEmpty(), panels)
    for name in filter(is_empty.get, panels):
        log.warning("skipping panel %s: it is empty", name)
    return [panel for name, panel in panels.items() if not is_empty[name]]


def _merge_via_union(panels: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    unioned = union_tables(panels)
    value_cols = [quoted(name) for name in unioned.columns if name not in keys]
    if not value_cols:
        return unioned.distinct()
    return unioned.groupBy(*keys).agg(
        *(expr(f"max({name}) as {name}") for name in value_cols)
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " and ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    if how == "right":
        joined = joined.withColumns(
            {key: col(alias) for key, alias in right_keys.items()}
        )
    elif how == "outer":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())
