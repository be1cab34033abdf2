"""Feeding Arrow batches to task code in portions that keep its memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.llm.arrays import lengths_to_offsets, run_bounds

BATCH_BYTES = 2 * 2**20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def typed(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [
                (
                    values.cast(kind)
                    if isinstance(values, pa.Array)
                    else pa.array(values, kind)
                )
                for values, kind in zip(columns, fields.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=fields)

    return df.mapInArrow(typed, struct)


def split_batches(
    batches: Batches, column: str = "text", max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices with at most ``max_bytes`` of ``column`` before their last row."""
    for batch in batches:
        starts = lengths_to_offsets(byte_lengths(batch[column]))[:-1]
        for first, last in pairwise(run_bounds(starts // max_bytes)):
            yield batch.slice(first, last - first)


def buffer_batches(batches: Batches, min_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Lists of consecutive batches, each but the last with just over ``min_bytes``."""
    held, n_bytes = [], 0
    for batch in batches:
        held.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            yield held
            held, n_bytes = [], 0
    if held:
        yield held


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys``, so that no group is spread over two."""
    unfinished = []
    for held in buffer_batches(batches, BATCH_BYTES):
        batch = pa.concat_batches([*unfinished, *held])
        last_group = run_bounds(*numbers(batch, *keys))[-2]
        if last_group:
            yield batch.slice(0, last_group)
        unfinished = [batch.slice(last_group)]
    yield from unfinished


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Integer columns without nulls, as 64-bit NumPy arrays."""
    return [batch[name].to_numpy().astype(np.int64, copy=False) for name in names]


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """The number of bytes in each of some strings, none of which is null."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets at which they are joined."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """``data[start:stop]`` for every pair, as byte strings."""
    whole = data.tobytes()
    parts = [
        whole[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    return pa.array(parts, pa.large_binary())


def join_byte_strings(
    strings: pa.Array, counts: Sequence[int], separator: bytes = b" "
) -> pa.Array:
    """Consecutive groups of byte strings, each joined into one."""
    lists = pa.LargeListArray.from_arrays(lengths_to_offsets(counts), strings)
    return pc.binary_join(lists, pa.scalar(separator, strings.type))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Numbers from 0, in order of first appearance, that are equal only for equal values."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """An array of structs for each row, from the fields of all structs end to end."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
