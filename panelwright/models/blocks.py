"""NumPy blocks of cells on the executors, and local or distributed aggregation over them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelwright.runtime import cached

PACKED_SCHEMA = "numbers binary"

# Partial sums are tree-aggregated until at most this many remain to collect on the driver.
MAX_PARTIAL_SUMS = 64

_FIXED_ROWS = 5


class Block:
    """Cells sorted by group and level. ``x`` has a row per regressor and a column per cell."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.group, self.level = matrix[:2].astype(np.int64)
        self.n_rows, self.n_active, self.count = matrix[2:_FIXED_ROWS]
        self.x = matrix[_FIXED_ROWS:]

    @classmethod
    def of(cls, columns: Sequence) -> Block:
        """Build a block from the group, level, n_rows, n_active, count and regressor columns."""
        matrix = np.array([np.asarray(column) for column in columns], dtype=np.float64)
        return cls(matrix.take(np.lexsort((matrix[1], matrix[0])), axis=1))

    def where(self, keep: np.ndarray) -> Block:
        """Filter the cells by the boolean mask ``keep``."""
        return self if keep.all() else Block(self.matrix.compress(keep, axis=1))

    def intercept_only(self) -> Block:
        """Return a copy with no regressors and all cells assigned to a single level."""
        matrix = self.matrix[:_FIXED_ROWS].copy()
        matrix[1] = 0
        return Block(matrix)

    def pieces(self, size: int) -> list[Block]:
        """Split into blocks of at most ``size`` cells to bound memory usage per pass."""
        return [
            Block(self.matrix[:, i : i + size]) for i in range(0, len(self.group), size)
        ]


BlockFunction = Callable[[Block], Sequence[np.ndarray]]
BlockAggregator = Callable[[BlockFunction], list[np.ndarray]]


def sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the last axis of ``values`` by a sorted ``index``, which becomes the first axis."""
    totals = np.zeros((size, *values.shape[:-1]))
    if len(index):
        starts = np.flatnonzero(np.diff(index, prepend=-1))
        totals[index[starts]] = np.moveaxis(
            np.add.reduceat(values, starts, axis=-1), -1, 0
        )
    return totals


def pack_array(array: np.ndarray) -> pa.RecordBatch:
    """Serialize an array to a single-row record batch with ``PACKED_SCHEMA``."""
    return pa.record_batch(
        [pa.array([array.tobytes()], pa.binary())], names=["numbers"]
    )


def pack_blocks(cells_df: DataFrame) -> DataFrame:
    """Serialize cells with the columns expected by :meth:`Block.of` to one row per block.

    Each pass then sends a few binary values to Python instead of converting every cell again.
    """
    return cells_df.mapInArrow(_pack_batches, PACKED_SCHEMA)


@contextmanager
def distributed_total(
    blocks: DataFrame, n_regressors: int, n_tasks: int
) -> Iterator[BlockAggregator]:
    """Cache packed ``blocks`` and yield an aggregator that sums a block function over them."""
    height = _FIXED_ROWS + n_regressors

    def aggregate(function: BlockFunction) -> list[np.ndarray]:
        sums_df = blocks.mapInArrow(
            partial(_sum_blocks, function, height), PACKED_SCHEMA
        )
        n_partitions = n_tasks
        while n_partitions > MAX_PARTIAL_SUMS:
            n_partitions = math.ceil(n_partitions / MAX_PARTIAL_SUMS)
            sums_df = sums_df.repartition(n_partitions).mapInArrow(
                _merge_partial_sums, PACKED_SCHEMA
            )
        zeros = function(Block(np.empty((height, 0))))
        flat_sum = sum(
            (np.frombuffer(row.numbers) for row in sums_df.collect()), _flatten(zeros)
        )
        arrays = np.split(flat_sum, np.cumsum([zero.size for zero in zeros])[:-1])
        return [
            array.reshape(zero.shape) for array, zero in zip(arrays, zeros, strict=True)
        ]

    with cached(blocks):
        yield aggregate


def local_total(blocks: Sequence[Block], function: BlockFunction) -> list[np.ndarray]:
    """Sum ``function`` over blocks within a single task, accumulating one block at a time."""
    sums = []
    for block_sums in map(function, blocks):
        sums = [
            acc + value for acc, value in zip_longest(sums, block_sums, fillvalue=0)
        ]
    return sums


def _flatten(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in arrays], dtype=np.float64)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(row.as_buffer()) for batch in batches for row in batch.column(0)
    )


def _sum_vectors(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(vectors, None)) is not None:
        yield pack_array(sum(vectors, first))


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (pack_array(Block.of(batch.columns).matrix) for batch in batches)


def _sum_blocks(
    function: BlockFunction, height: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (Block(array.reshape(height, -1)) for array in _unpack(batches))
    return _sum_vectors(_flatten(function(block)) for block in blocks)


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_vectors(_unpack(batches))
