"""Co-locate identical text windows without shuffling every window.

Each window gets an *anchor*, a key derived only from its content, so identical windows get the same
anchor. Adjacent windows usually share an anchor and are then shuffled as a single *chunk* of text.
Anchors are counted first, and only chunks whose anchor occurs more than once are extracted and
shuffled. To limit skew, the chunks of a frequent anchor are salted into several *parts*, none much
larger than ``group_size``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from panelwright.llm.arrays import find_mask_runs, segment_ids
from panelwright.llm.batches import (
    Batches,
    Columns,
    flatten_bytes,
    map_batches,
    numbers,
    slice_bytes,
    split_batches,
    rebatch_by_group,
)
from panelwright.llm.documents import ROW_KEY
from panelwright.operators.lookup import salted_join
from panelwright.sources.scratch import ScratchDirectory

GROUP_SIZE = 1000

# A chunk is the byte range [start, stop) of a row's text; `core` is the anchor's offset within it.
# A row with a null anchor is a match instead: a span confirmed to be a duplicate.
LOCATION_SCHEMA = "doc long, variant long, start int, stop int, anchor long, core int"
CHUNK_SCHEMA = f"{LOCATION_SCHEMA}, text binary"
SPANS_TYPE = "array<struct<start: long, stop: long>>"

_CHUNKS_PER_BATCH = 2**16


def build_match_rows(
    doc: np.ndarray, variant: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> list[np.ndarray | pa.Array]:
    """Format duplicate spans as ``CHUNK_SCHEMA`` rows with null anchor, core and text."""
    return [doc, variant, start, stop, *[pa.nulls(len(doc))] * 3]


def found(rows: DataFrame) -> DataFrame:
    """Select the confirmed duplicate spans from ``LOCATION_SCHEMA`` or ``CHUNK_SCHEMA`` rows."""
    return rows.where("anchor is null").select(*ROW_KEY, "start", "stop")


def filter_unresolved_chunks(rows: DataFrame) -> DataFrame:
    """Keep the chunks that still need to be compared with others that share their anchor."""
    return rows.where("anchor is not null")


def filter_shared_anchors(
    rows: DataFrame, scratch: ScratchDirectory, group_size: int
) -> DataFrame:
    """Keep rows with a repeated anchor and add ``n_parts``, the number of parts for each group."""
    counts_df = scratch.save(rows.groupBy("anchor").count().where("count > 1"))
    part_counts_df = counts_df.select(
        "anchor", ceil(col("count") / group_size).alias("n_parts")
    )
    return salted_join(rows, part_counts_df, ["anchor"], counts=counts_df)


def group_locations_by_row(locations_df: DataFrame) -> DataFrame:
    """Aggregate chunk locations into one row per document."""
    location = struct("start", "stop", "anchor", "core", "n_parts")
    return locations_df.groupBy(*ROW_KEY).agg(collect_set(location).alias("places"))


def extract_chunks(texts_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Extract the text of the chunks listed by :func:`group_locations_by_row`."""
    return map_batches(
        texts_df.join(locations_df, ROW_KEY),
        _extract_chunk_batches,
        f"{LOCATION_SCHEMA}, n_parts long, text binary",
    )


def compare_groups(
    chunks_df: DataFrame, compare_fn: Callable[[pa.RecordBatch], Iterable[Columns]]
) -> DataFrame:
    """Apply ``compare_fn`` to batches of complete anchor groups or parts.

    ``compare_fn`` must yield ``CHUNK_SCHEMA`` rows.
    """

    def compare_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, ["anchor", "part"]):
            yield from compare_fn(batch)

    salt = pmod(xxhash64(*ROW_KEY, "start", spark_partition_id()), col("n_parts"))
    salted_df = chunks_df.withColumn("part", salt).repartition("anchor", "part")
    return map_batches(
        salted_df.sortWithinPartitions("anchor", "part"), compare_batches, CHUNK_SCHEMA
    )


def with_spans(
    texts_df: DataFrame, span_dfs: Sequence[DataFrame], scratch: ScratchDirectory
) -> DataFrame:
    """Return every document's ``doc_id`` and ``text``, left-joined with its duplicate ``spans``."""
    grouped = reduce(DataFrame.unionByName, span_dfs).groupBy(*ROW_KEY)
    spans_df = scratch.save(
        grouped.agg(collect_set(struct("start", "stop")).alias("spans"))
    )
    return texts_df.join(spans_df, ROW_KEY, "left").select("doc_id", "text", "spans")


def covered_byte_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Flag the bytes covered by a span in the concatenated texts of a :func:`with_spans` batch."""
    data, offsets = flatten_bytes(batch["text"])
    row_idx, spans = _unnest(batch["spans"])
    starts, stops = numbers(spans, "start", "stop")
    coverage = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage, offsets[row_idx] + starts, np.int32(1))
    np.add.at(coverage, offsets[row_idx] + stops, np.int32(-1))
    return np.cumsum(coverage, out=coverage)[:-1] > 0


def mask_runs_by_sequence(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's maximal runs of True as run offsets and relative starts and stops."""
    starts, stops = find_mask_runs(mask, offsets)
    run_offsets = np.searchsorted(starts, offsets)
    sequence_starts = np.repeat(offsets[:-1], np.diff(run_offsets))
    return run_offsets, starts - sequence_starts, stops - sequence_starts


def _extract_chunk_batches(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        all_row_idx, all_locations = _unnest(batch["places"])
        for batch_start in range(0, len(all_row_idx), _CHUNKS_PER_BATCH):
            row_idx = all_row_idx[batch_start : batch_start + _CHUNKS_PER_BATCH]
            locations = all_locations.slice(batch_start, _CHUNKS_PER_BATCH)
            starts, stops = numbers(locations, "start", "stop")
            chunks = slice_bytes(
                data, offsets[row_idx] + starts, offsets[row_idx] + stops
            )
            yield [
                *(key[row_idx] for key in numbers(batch, *ROW_KEY)),
                *locations.columns,
                chunks,
            ]


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Explode lists of structs, returning the parent row indices and the structs."""
    row_idx = segment_ids(lists.value_lengths().fill_null(0).to_numpy())
    return row_idx, pa.RecordBatch.from_struct_array(lists.flatten())
