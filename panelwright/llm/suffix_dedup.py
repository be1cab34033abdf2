"""Remove every occurrence of long duplicate byte strings, using a distributed suffix array.

Only a sparse set of suffixes is sorted. Each window of ``min_length`` bytes selects a *core*: its
minimizer, the short substring with the smallest hash. Identical windows therefore select the same
core at the same offset. Spark buckets the suffixes that start at cores by prefix, and
:mod:`suffix_sort` sorts each bucket and finds duplicates from the longest common extensions of
adjacent suffixes.

A bucket too large for one task is sorted in salted parts. Matches across parts are resolved in
later rounds, which split the bucket using progressively longer cores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from panelwright.errors import ConfigError
from panelwright.llm.arrays import SpanHasher, segment_ids, ragged_range, run_bounds
from panelwright.llm.batches import (
    Batches,
    Columns,
    unflatten_bytes,
    factorize,
    flatten_bytes,
    map_batches,
    build_struct_lists,
    numbers,
    slice_bytes,
    split_batches,
)
from panelwright.llm.documents import ROW_KEY, doc_id, row_key, text_bytes
from panelwright.llm.repeats import (
    GROUP_SIZE,
    LOCATION_SCHEMA,
    SPANS_TYPE,
    compare_groups,
    covered_byte_mask,
    extract_chunks,
    build_match_rows,
    found,
    mask_runs_by_sequence,
    group_locations_by_row,
    filter_unresolved_chunks,
    filter_shared_anchors,
    with_spans,
)
from panelwright.llm.suffix_sort import repeated_extents
from panelwright.runtime import repartition_small_scan
from panelwright.sources.scratch import ScratchDirectory

_CORE_BYTES = 32
_BANDS_PER_ROUND = 6
_WINDOWS_PER_BATCH = 2**16


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but matches never cross document
    boundaries. All occurrences are removed, and all are matched against the original input.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, and the ``kept``
    bytes, which may contain partial multi-byte characters. Null text is treated as empty. IDs do
    not affect matching, so null and duplicate IDs are allowed, and duplicate rows match each other
    like any other copies.
    ``group_size`` is the number of suffixes sorted together; it does not affect the result.
    """
    if min_length < 1 or group_size < 2:
        raise ConfigError("min_length must be at least 1 and group_size at least 2")
    scratch = ScratchDirectory(docs.sparkSession, "repeated-bytes")
    texts_df = docs.select(doc_id(), *row_key(), text_bytes())
    core_length = min(_CORE_BYTES, (min_length + 1) // 2)

    find_cores = partial(_find_cores, min_length=min_length, core_length=core_length)
    locations_df = scratch.save(
        map_batches(repartition_small_scan(texts_df), find_cores, LOCATION_SCHEMA)
    )
    span_dfs = [scratch.save(found(locations_df))]
    candidates_df = scratch.save(
        group_locations_by_row(
            filter_shared_anchors(
                filter_unresolved_chunks(locations_df), scratch, group_size
            )
        )
    )
    scratch.release(locations_df)

    chunks_df = extract_chunks(texts_df, candidates_df)
    band_width = min_length - core_length + 1
    round_dfs = []
    while True:
        band_width = -(-band_width // _BANDS_PER_ROUND)
        find_repeats = partial(
            _find_bucket_repeats, min_length=min_length, band_width=band_width
        )
        round_dfs.append(scratch.save(compare_groups(chunks_df, find_repeats)))
        if filter_unresolved_chunks(round_dfs[-1]).isEmpty():
            break
        chunks_df = filter_shared_anchors(
            filter_unresolved_chunks(round_dfs[-1]), scratch, group_size
        )

    annotated_df = with_spans(texts_df, [*span_dfs, *map(found, round_dfs)], scratch)
    scratch.release(candidates_df, *span_dfs, *round_dfs)
    return map_batches(
        annotated_df,
        _remove_covered_bytes,
        f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
    )


def _find_cores(
    batches: Batches, min_length: int, core_length: int
) -> Iterator[Columns]:
    """Yield ``LOCATION_SCHEMA`` rows: one chunk for each run of windows with the same core."""
    span_hasher = SpanHasher()
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        doc, variant = numbers(batch, *ROW_KEY)
        for tile_start in range(0, len(data) - min_length + 1, _WINDOWS_PER_BATCH):
            tile = data[tile_start : tile_start + _WINDOWS_PER_BATCH + min_length - 1]
            row_bounds = offsets - tile_start
            hashes = span_hasher(
                tile, slice(len(tile) - core_length + 1), slice(core_length, None)
            )
            minimizer_idx = _sliding_argmin(hashes, min_length - core_length + 1)

            runs = run_bounds(minimizer_idx)
            core = minimizer_idx[runs[:-1]]
            row_idx = np.searchsorted(row_bounds, core, side="right") - 1
            start = np.maximum(runs[:-1], row_bounds[row_idx])
            stop = np.minimum(runs[1:] + min_length - 1, row_bounds[row_idx + 1])
            row_idx, start, stop, core = (
                values[stop - start >= min_length]
                for values in (row_idx, start, stop, core)
            )

            # Periodic text produces many identical chunks. Only one per row needs to be compared.
            chunk_ids = factorize(slice_bytes(tile, start, stop)) * len(doc) + row_idx
            _, unique_idx, inverse, counts = np.unique(
                chunk_ids, return_index=True, return_inverse=True, return_counts=True
            )
            location = (
                doc[row_idx],
                variant[row_idx],
                start - row_bounds[row_idx],
                stop - row_bounds[row_idx],
            )
            anchor = hashes[core].view(np.int64)
            yield [values[unique_idx] for values in (*location, anchor, core - start)]
            if len(unique_idx) < len(row_idx):
                yield _merge_overlapping_spans(
                    *(values[counts[inverse] > 1] for values in (row_idx, *location))
                )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return (packed & 0xFFFFFFFF).view(np.int64)


def _merge_overlapping_spans(
    row_idx: np.ndarray,
    doc: np.ndarray,
    variant: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> Columns:
    """Merge overlapping spans into ``LOCATION_SCHEMA`` match rows. Spans must be sorted ascending."""
    bounds = run_bounds(row_idx, np.cumsum(start > np.roll(stop, 1)))
    first, last = bounds[:-1], bounds[1:] - 1
    return build_match_rows(doc[first], variant[first], start[first], stop[last])[:-1]


def _find_bucket_repeats(
    pieces: pa.RecordBatch, min_length: int, band_width: int
) -> Iterator[Columns]:
    """Yield the duplicate spans in each bucket, and narrower chunks for buckets split into parts."""
    chunk_ids = factorize(pieces["text"])
    _, unique_idx, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    yield build_match_rows(
        *numbers(pieces.filter(counts[chunk_ids] > 1), *ROW_KEY, "start", "stop")
    )

    distinct_chunks = pieces.take(unique_idx)
    anchor, n_parts = numbers(distinct_chunks, "anchor", "n_parts")
    bucket_sizes = np.diff(run_bounds(anchor))
    if len(
        candidates := distinct_chunks.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
    ):
        doc, variant, start, core, bucket = numbers(
            candidates, *ROW_KEY, "start", "core", "anchor"
        )
        left_extent, right_extent = repeated_extents(
            *flatten_bytes(candidates["text"]), core, bucket, min_length
        )
        span = (doc, variant, start + core - left_extent, start + core + right_extent)
        yield build_match_rows(
            *(values[left_extent + right_extent > 0] for values in span)
        )
    if len(salted_chunks := distinct_chunks.filter(n_parts > 1)):
        yield _split_into_bands(salted_chunks, min_length, band_width)


def _split_into_bands(
    pieces: pa.RecordBatch, min_length: int, band_width: int
) -> Columns:
    """Split chunks into bands of windows that start at a similar distance before the core.

    The windows in a band share all but ``band_width - 1`` bytes, and the shared bytes become its
    new core. Identical bands are deduplicated, because this round already reported them as matches.
    """
    data, offsets = flatten_bytes(pieces["text"])
    doc, variant, start, max_core_offset = numbers(pieces, *ROW_KEY, "start", "core")
    min_core_offset = max_core_offset - (np.diff(offsets) - min_length)
    n_bands = max_core_offset // band_width - min_core_offset // band_width + 1
    chunk_idx = segment_ids(n_bands)
    band_offset = ragged_range(min_core_offset // band_width, n_bands) * band_width

    old_core = (offsets[:-1] + max_core_offset)[chunk_idx]
    band_start = old_core - np.minimum(
        max_core_offset[chunk_idx], band_offset + band_width - 1
    )
    band_stop = (
        old_core - np.maximum(min_core_offset[chunk_idx], band_offset) + min_length
    )
    bands = slice_bytes(data, band_start, band_stop)
    unique_idx = np.unique(factorize(bands), return_index=True)[1]
    chunk_idx = chunk_idx[unique_idx]
    band_start = band_start[unique_idx]
    band_stop = band_stop[unique_idx]
    core = (old_core - band_offset)[unique_idx]

    core_bytes = slice_bytes(data, core, core + min_length - band_width + 1).to_pylist()
    anchor = np.fromiter(map(xxhash.xxh64_intdigest, core_bytes), np.uint64).view(
        np.int64
    )
    shift = (start - offsets[:-1])[chunk_idx]
    location = [
        doc[chunk_idx],
        variant[chunk_idx],
        band_start + shift,
        band_stop + shift,
    ]
    return [*location, anchor, core - band_start, bands.take(unique_idx)]


def _remove_covered_bytes(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        is_removed = covered_byte_mask(batch)
        run_offsets, starts, stops = mask_runs_by_sequence(is_removed, offsets)
        output_offsets = offsets - np.append(0, np.cumsum(stops - starts))[run_offsets]
        spans = build_struct_lists(run_offsets, start=starts, stop=stops)
        yield batch["doc_id"], np.diff(offsets), spans, unflatten_bytes(
            data[~is_removed], output_offsets
        )
