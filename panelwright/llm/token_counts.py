"""Token counts per field or section, consistent with whole-document tokenization.

Tokens can cross section boundaries, so encoding sections separately gives different tokens from
those the model receives. Instead, each document is encoded once in full, its tokens are joined to
its sections by character span, and an allocation rule assigns tokens that cross a boundary:

``start``
    to the section containing the token's first character;
``majority``
    to the section containing most of its characters, the earliest on a tie;
``proportional``
    to every overlapping section, weighted by character overlap.

Under every rule, section counts sum to the document's token count. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat_ws, length, lit, struct

from panelwright.errors import ConfigError
from panelwright.functions.expressions import as_column
from panelwright.llm.arrays import lengths_to_offsets, segment_ids, ragged_range
from panelwright.llm.batches import Batches, Columns, map_batches, split_batches
from panelwright.llm.documents import doc_id, valid_text
from panelwright.llm.tokenization import WorkerResource, SpanEncoder
from panelwright.runtime import repartition_small_scan

ALLOCATION_RULES = ("start", "majority", "proportional")

_COUNTS_SCHEMA = (
    "doc_id long, section_no int, section string, start long, stop long, "
    "n_tokens double, n_crossing long, doc_tokens long"
)


def with_field_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate the non-null ``fields`` into ``text``, with one section per field."""
    sections, start = [], lit(0)
    for name in fields:
        stop = start + length(as_column(name))
        bounds = start.alias("start"), stop.alias("stop")
        sections.append(struct(lit(name).alias("name"), *bounds))
        start = start + coalesce(length(as_column(name)) + len(separator), lit(0))
    text = concat_ws(separator, *map(as_column, fields))
    return df.select("doc_id", text.alias("text"), array(*sections).alias("sections"))


def count_tokens_by_section(
    docs_df: DataFrame,
    rank_file: str,
    sections: Column | str | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per document section using the byte-level BPE in ``rank_file``.

    ``sections`` is an array of structs with ``name``, ``start`` and ``stop``, using zero-based
    character offsets. By default, each line is a section named ``line``, including its line feed.
    Sections are clipped to the text, and overlaps are assigned to the section that starts first.
    Empty sections and those with a null bound are dropped. Text outside all sections is reported
    with a null name. An empty or null text produces one row with a null name and zero tokens.
    Rows are processed independently, so ids may be null or duplicated.

    Returns one row per section: ``doc_id``, ``section_no``, ``section``, ``start``, ``stop``,
    ``n_tokens`` (allocated count), ``n_crossing`` (tokens only partly inside) and ``doc_tokens``.
    """
    if rule not in ALLOCATION_RULES:
        raise ConfigError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    section_cols = [] if sections is None else [as_column(sections).alias("sections")]
    count_fn = partial(
        _count_section_tokens,
        encoder=WorkerResource(docs_df.sparkSession, rank_file, SpanEncoder),
        rule=rule,
    )
    return map_batches(
        repartition_small_scan(docs_df.select(doc_id(), valid_text(), *section_cols)),
        count_fn,
        _COUNTS_SCHEMA,
    )


def allocate_tokens(
    token_starts: np.ndarray, token_stops: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return allocated and crossing token counts per interval between ascending ``boundaries``."""
    n_sections = len(boundaries) - 1
    first_section = np.searchsorted(boundaries, token_starts, side="right") - 1
    crosses = token_stops > boundaries[first_section + 1]
    n_contained = np.bincount(first_section[~crosses], minlength=n_sections)

    first_section = first_section[crosses]
    starts = token_starts[crosses]
    stops = token_stops[crosses]
    n_spanned = np.searchsorted(boundaries, stops) - first_section
    token_idx = segment_ids(n_spanned)
    section_idx = ragged_range(first_section, n_spanned)
    overlap = np.minimum(stops[token_idx], boundaries[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], boundaries[section_idx])
    if rule == "proportional":
        shares = np.bincount(
            section_idx, overlap / (stops - starts)[token_idx], n_sections
        )
    elif rule == "majority":
        max_idx = np.lexsort((section_idx, -overlap, token_idx))[
            lengths_to_offsets(n_spanned)[:-1]
        ]
        shares = np.bincount(section_idx[max_idx], minlength=n_sections)
    else:
        shares = np.bincount(first_section, minlength=n_sections)
    return (n_contained + shares).astype(np.float64), np.bincount(
        section_idx, minlength=n_sections
    )


def _count_section_tokens(
    batches: Batches, encoder: WorkerResource[SpanEncoder], rule: str
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        if "sections" in batch.column_names:
            doc_sections = list(
                map(_fill_section_gaps, batch["sections"].to_pylist(), map(len, texts))
            )
        else:
            doc_sections = list(map(_split_line_sections, texts))
        names, lengths = zip(
            *(section for sections in doc_sections for section in sections), strict=True
        )
        n_sections = np.array(list(map(len, doc_sections)))
        boundaries = lengths_to_offsets(lengths)
        row_idx = segment_ids(n_sections)
        text_offsets = boundaries[lengths_to_offsets(n_sections)]

        starts, stops = encoder.get().spans(texts)
        yield (
            batch["doc_id"].take(row_idx),
            ragged_range(0, n_sections),
            pa.array(names, pa.string()),
            boundaries[:-1] - text_offsets[row_idx],
            boundaries[1:] - text_offsets[row_idx],
            *allocate_tokens(starts, stops, boundaries, rule),
            np.diff(np.searchsorted(starts, text_offsets))[row_idx],
        )


def _split_line_sections(text: str) -> list[tuple[str | None, int]]:
    *full_lines, tail = text.split("\n")
    sections = [("line", len(line) + 1) for line in full_lines] + [
        ("line", len(tail))
    ] * bool(tail)
    return sections or [(None, 0)]


def _fill_section_gaps(
    sections: Sequence[dict | None] | None, n_chars: int
) -> list[tuple[str | None, int]]:
    """Return ``(name, length)`` for each section and gap, covering the text without overlap."""
    bounded = [
        s
        for s in sections or []
        if s and s["start"] is not None and s["stop"] is not None
    ]
    segments, prev_stop = [], 0
    for section in sorted(bounded, key=lambda section: section["start"]):
        start = max(section["start"], prev_stop)
        stop = min(section["stop"], n_chars)
        if start < stop:
            segments += [(None, start - prev_stop), (section["name"], stop - start)]
            prev_stop = stop
    segments.append((None, n_chars - prev_stop))
    return [segment for segment in segments if segment[1]] or [(None, 0)]
