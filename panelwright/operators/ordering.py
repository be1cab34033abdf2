"""Operations that need a total order, without sorting a whole group in one task.

Rows are range-partitioned into slices of consecutive keys. Window functions run within a slice,
and computations across slices use only one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    first,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelwright.functions.expressions import as_column, literal
from panelwright.runtime import materialize, get_shuffle_partitions

SLICE = "_slice"
_OFFSET = "_opening"
_SAMPLES_PER_SLICE = 32


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1.

    Each task keeps only its local top ``n``.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


class RangePartitioner:
    """Split a key range into one slice per shuffle partition.

    Keys are strings or numbers, sorted ascending with nulls first. The boundaries come from a
    sample of ``rows``, which only affects how balanced the slices are.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[Column | str]) -> None:
        self._key = struct(
            *(as_column(key).alias(f"col{i}") for i, key in enumerate(keys, 1))
        )
        n_slices = get_shuffle_partitions(rows.sparkSession)
        sampling_hash = xxhash64(monotonically_increasing_id()).alias("lot")
        randomized = rows.select(self._key.alias("key"), sampling_hash).orderBy("lot")
        sample = randomized.limit(n_slices * _SAMPLES_PER_SLICE).agg(
            sort_array(collect_list("key"))
        )
        bounds = (sorted_keys := sample.first()[0])[
            :: len(sorted_keys) // n_slices + 1
        ][1:]
        structs = ", ".join(
            f"struct({', '.join(map(literal, bound))})" for bound in bounds
        )
        self._borders = expr(f"array({structs})").cast(
            f"array<{randomized.dtypes[0][1]}>"
        )
        self._n_borders = len(bounds)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, found by binary search over the boundaries."""
        df = df.withColumn(SLICE, lit(0))
        for bit in reversed(range(self._n_borders.bit_length())):
            at_or_above = self._key >= get(self._borders, col(SLICE) + (2**bit - 1))
            df = df.withColumn(
                SLICE, col(SLICE) + when(at_or_above, 2**bit).otherwise(0)
            )
        return df

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per slice ID; hashing the IDs would cause collisions."""
        return df.repartitionById(self._n_borders + 1, SLICE)


def cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window from the first row of a partition through the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a cumulative sum, ``running_<col>``, and group total, ``total_<col>``, per value column.

    ``order_by`` is ascending and must be unique within a group. ``value_cols`` must be non-null.
    """
    df = materialize(df)
    partitioner = RangePartitioner(df, [*group_cols, *order_by])
    sliced = partitioner.numbered(df)
    slice_keys = [*group_cols, SLICE]
    offset_window = cumulative_window(group_cols, [SLICE])
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *slice_keys,
            lit(True).alias(_OFFSET),
            *(
                (F.sum(name).over(offset_window) - col(name)).alias(name)
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    # Prepend an offset row to each slice, holding the sums of all preceding slices.
    partitioned = partitioner.dealt(
        sliced.unionByName(offsets, allowMissingColumns=True)
    )
    row_window = cumulative_window(slice_keys, [asc_nulls_last(_OFFSET), *order_by])
    running = {f"running_{name}": F.sum(name).over(row_window) for name in value_cols}
    totals = {
        f"total_{name}": first(f"total_{name}").over(row_window) for name in value_cols
    }
    return (
        partitioned.withColumns(running | totals)
        .where(isnull(_OFFSET))
        .drop(SLICE, _OFFSET)
    )
