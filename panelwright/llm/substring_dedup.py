"""Remove duplicate word sequences from all but the first document that contains them.

Texts are parsed by :mod:`recompression`, which gives identical windows the same high-level symbol.
Spark counts those symbols across the corpus and shuffles windows that share one to the same task,
where they are verified using collision-free IDs. Windows of a very frequent symbol are verified in
salted parts, and the earliest occurrences from each part are then compared in a final pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.errors import ConfigError
from panelwright.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    segment_ids,
    ragged_range,
    run_bounds,
)
from panelwright.llm.batches import (
    Batches,
    Columns,
    join_byte_strings,
    map_batches,
    build_struct_lists,
    numbers,
    split_batches,
)
from panelwright.llm.documents import ROW_KEY, doc_id, row_key, text_bytes
from panelwright.llm.recompression import exact_window_ids, window_symbols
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
from panelwright.llm.words import Words
from panelwright.operators.lookup import salted_join
from panelwright.runtime import repartition_small_scan
from panelwright.sources.scratch import ScratchDirectory

_WINDOWS_PER_BATCH = 2**15


def remove_repeated_words(
    docs: DataFrame, window: int = 13, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Words are split on ASCII spaces and compared without normalization. Windows are matched against
    the original input, and duplicates that occur only within one document are kept.

    Returns ``doc_id``, ``n_words``, the maximal removed ``spans`` as zero-based word offsets, and
    the ``kept`` words joined by single spaces. Null text has no words. Null IDs sort last, and rows
    with the same ID, including duplicate rows, are not deduplicated against each other.
    ``group_size`` is the number of chunks verified together; it does not affect the result.
    """
    if window < 1 or group_size < 1:
        raise ConfigError("window and group_size must be at least 1")
    scratch = ScratchDirectory(docs.sparkSession, "repeated-words")
    texts_df = docs.select(doc_id(), *row_key(), text_bytes())

    locations_df = scratch.save(
        map_batches(
            repartition_small_scan(texts_df),
            partial(_find_chunk_locations, window=window),
            LOCATION_SCHEMA,
        )
    )
    candidates_df = scratch.save(
        group_locations_by_row(filter_shared_anchors(locations_df, scratch, group_size))
    )
    scratch.release(locations_df)

    verify_windows = partial(_verify_duplicate_windows, window=window)
    verified_df = scratch.save(
        compare_groups(extract_chunks(texts_df, candidates_df), verify_windows)
    )
    annotated_df = with_spans(
        texts_df,
        [
            found(verified_df),
            _find_duplicate_spans(filter_unresolved_chunks(verified_df)),
        ],
        scratch,
    )
    scratch.release(candidates_df, verified_df)
    return map_batches(
        annotated_df,
        _remove_covered_words,
        f"doc_id long, n_words long, spans {SPANS_TYPE}, kept string",
    )


def _find_chunk_locations(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield ``LOCATION_SCHEMA`` rows: one chunk for each run of windows with the same symbol."""
    span_hasher = SpanHasher()
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        doc, variant = numbers(batch, *ROW_KEY)
        word_to_row = segment_ids(words.counts)
        for offset in range(0, len(words.starts) - window + 1, _WINDOWS_PER_BATCH):
            tile = slice(offset, offset + _WINDOWS_PER_BATCH + window - 1)
            starts, stops, rows = (
                words.starts[tile],
                words.stops[tile],
                word_to_row[tile],
            )
            base_offset = starts[0]
            tokens = span_hasher(
                words.data[base_offset : stops[-1]],
                starts - base_offset,
                stops - base_offset,
            )
            symbols = window_symbols(tokens, window, span_hasher).view(np.int64)

            runs = run_bounds(symbols, rows[: len(symbols)], rows[window - 1 :])
            first, last = runs[:-1], runs[1:] + window - 2
            first, last = (
                bounds[rows[first] == rows[last]] for bounds in (first, last)
            )
            row_idx = rows[first]
            start, stop = (
                bounds - words.text_offsets[row_idx]
                for bounds in (starts[first], stops[last])
            )
            yield doc[row_idx], variant[row_idx], start, stop, symbols[
                first
            ], np.zeros_like(row_idx)


def _verify_duplicate_windows(pieces: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield spans that also occur in an earlier document, then windows to compare across parts."""
    words = Words.of(pieces["text"])
    vocabulary, tokens = words.vocabulary()
    n_windows = words.counts - window + 1
    chunk_idx = segment_ids(n_windows)
    first_word = ragged_range(words.word_offsets[:-1], n_windows)
    window_ids = exact_window_ids(tokens, first_word, window)

    columns = numbers(pieces, *ROW_KEY, "start", "anchor", "core", "n_parts")
    doc, variant, base_offset, anchor, core, n_parts = (
        values[chunk_idx] for values in columns
    )
    base_offset = base_offset - words.text_offsets[chunk_idx]
    start = base_offset + words.starts[first_word]
    stop = base_offset + words.stops[first_word + window - 1]
    earliest_doc = np.full(len(window_ids), doc.max())
    np.minimum.at(earliest_doc, window_ids, doc)
    is_duplicate = doc > earliest_doc[window_ids]

    runs = run_bounds(chunk_idx, is_duplicate)
    first, last = (
        bounds[is_duplicate[runs[:-1]]] for bounds in (runs[:-1], runs[1:] - 1)
    )
    yield build_match_rows(doc[first], variant[first], start[first], stop[last])

    if len(unresolved_idx := np.flatnonzero((n_parts > 1) & ~is_duplicate)):
        lengths = np.full(len(unresolved_idx), window)
        window_words = vocabulary.take(
            tokens[ragged_range(first_word[unresolved_idx], lengths)]
        )
        texts = join_byte_strings(window_words, lengths)
        yield [
            *(
                values[unresolved_idx]
                for values in (doc, variant, start, stop, anchor, core)
            ),
            texts,
        ]


def _find_duplicate_spans(windows_df: DataFrame) -> DataFrame:
    """Return the spans of individual windows that also occur in a document with a smaller ID."""
    earliest_df = windows_df.groupBy("text").agg(F.min("doc").alias("earliest"))
    joined_df = salted_join(windows_df, earliest_df, ["text"])
    return joined_df.where("doc > earliest").select(*ROW_KEY, "start", "stop")


def _remove_covered_words(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        is_removed = covered_byte_mask(batch)[words.starts]
        run_offsets, starts, stops = mask_runs_by_sequence(
            is_removed, words.word_offsets
        )
        n_remaining = words.counts - np.diff(
            lengths_to_offsets(stops - starts)[run_offsets]
        )
        deduped_texts = join_byte_strings(
            words.strings().filter(~is_removed), n_remaining
        ).view(pa.large_string())
        yield batch["doc_id"], words.counts, build_struct_lists(
            run_offsets, start=starts, stop=stops
        ), deduped_texts
