"""Parallel CSV reader that applies the same parsing rules regardless of file size or producer.

Lines end in LF or CRLF, which may be mixed. A field that starts with a double quote extends to its
closing quote, may contain commas and line breaks, and escapes quotes by doubling them. Empty lines
outside quotes and a leading byte-order mark are skipped. Each file's first record is its header,
which is used to resolve columns by name. An empty field is null. A record is *malformed* if its
field count differs from the header's or it has an unclosed quote at the end of the file.

Spark's built-in reader parses a multiline CSV file in a single task. Here, tasks split files into
chunks of lines and compute each chunk's final quote state for both initial states: inside and
outside a quote. These transitions are enough to identify the chunks that start mid-record, whose
leading fragments are then appended to the chunk where the record began.

Most chunks are *regular*: complete records with no stray quote, carriage return or NUL. Arrow's CSV
reader follows the rules above for these, and is much faster than the regex fallback for the rest.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelwright.functions.expressions import array_of, literal
from panelwright.functions.labels import lookup_label
from panelwright.operators.lookup import lookup_join
from panelwright.runtime import materialize
from panelwright.sources.csv_text import QUOTED_TEXT, split_fields_sql
from panelwright.sources.scratch import ScratchDirectory

CHUNK_BYTES = 2**20
MALFORMED_SCHEMA = "file string, record string, reason string"

_CHUNK_KEYS = ["file", "chunk"]
_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\n]*+'
_FIELDS = rf'(?:[^"\n]*+|{_FIELD}(?:,{_FIELD})*+)'
_RECORD = rf"{_FIELDS}\n"
_ALL_RECORDS = rf"\A(?:{_RECORD})*+"
_REGULAR_FIELD = r'(?:"(?:[^"\x00]|"")*"|[^",\r\n\x00]*)'
_REGULAR = rf"\A{_REGULAR_FIELD}(?:(?:,|\r?\n){_REGULAR_FIELD})*\r?\z"

# Keep row groups small, since a reader may hold a whole row group of chunks in memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 16}

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_csv(
    spark: SparkSession, path: str, column_name: Callable[[str], str]
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files and return the valid records and the malformed records.

    Valid records have string columns, named by applying ``column_name`` to each header field.
    """
    raw_chunks = ScratchDirectory(spark, "csv").save(
        _chunks(spark, path), _SMALL_ROW_GROUP_OPTIONS
    )
    chunks, unclosed_chunks = _align_to_record_boundaries(raw_chunks)
    headers = materialize(_extract_headers(chunks))
    distinct_headers = sorted(
        row.header for row in headers.select("header").distinct().collect()
    )
    names = {
        field: column_name(field) for header in distinct_headers for field in header
    }
    columns = list(dict.fromkeys(names.values()))

    file_columns = transform("header", lambda field: lookup_label(field, names))
    output_columns = array_of(map(literal, columns)).cast("array<string>")
    positions = transform(
        output_columns,
        lambda name: (array_position(file_columns, name) - 1).cast("int"),
    )
    file_layouts = headers.withColumns(
        {"places": positions, "width": size("header")}
    ).drop("header")
    chunks_with_layout = lookup_join(chunks, file_layouts, ["file"])
    field_count_matches = size("fields") == col("width")
    field_exprs = (
        f"nullif(get(fields, places[{i}]), '') as _{i}" for i in range(len(columns))
    )
    regex_records = (
        _records(chunks_with_layout.where("not regular"))
        .where(field_count_matches)
        .selectExpr(*field_exprs)
    )
    regular_chunks = chunks_with_layout.where("regular").selectExpr(
        "text", "width", "places", "chunk = header_chunk"
    )
    arrow_records = regular_chunks.mapInArrow(
        partial(_parse_regular, regex_records.columns), regex_records.schema
    )

    reason_sql = "concat('expected ', width, ' fields') as reason"
    field_count_errors = (
        _records(chunks_with_layout)
        .where(~field_count_matches)
        .selectExpr("file", "record", reason_sql)
    )
    trailing_text = chunks.select(
        "file", regexp_replace("text", _ALL_RECORDS, "").alias("text")
    )
    unclosed_quotes = trailing_text.where("text <> ''").union(
        unclosed_chunks.select("file", "text")
    )
    malformed = field_count_errors.union(
        unclosed_quotes.withColumn("reason", lit("quote is never closed"))
    )
    return arrow_records.union(regex_records).toDF(*columns), malformed


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read chunks of complete lines, numbered in file order, with their quote state transitions."""
    chunk_bytes = CHUNK_BYTES

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_split, chunk_id = None, 0
        for batch in batches:
            files, split_offsets, lines = batch.columns
            size_buckets = np.cumsum(pc.binary_length(lines)) // chunk_bytes
            is_boundary = np.diff(
                [pc.dictionary_encode(files).indices, split_offsets, size_buckets]
            ).any(axis=0)
            for start, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
            ):
                # A split has no more chunks than bytes, so IDs starting at its offset are unique.
                split = files[start].as_py(), split_offsets[start].as_py()
                previous_split, chunk_id = split, (
                    chunk_id + 1 if split == previous_split else split[1]
                )
                chunk_lines = lines[start:end]
                # Only lines that contain a quote can change the quote state.
                lines_with_quotes = chunk_lines.filter(
                    pc.match_substring(chunk_lines, '"')
                )
                columns = {
                    "text": _join_lines(chunk_lines),
                    "quotes": _join_lines(lines_with_quotes),
                }
                columns["regular"] = pc.match_substring_regex(columns["text"], _REGULAR)
                yield pa.record_batch(
                    {"file": [split[0]], "chunk": [chunk_id], **columns}
                )

    lines = spark.read.text(path, lineSep="\n")
    lines_with_metadata = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    text_in_quote = concat(lit('"'), "text")
    complete_records_pattern = rf"{_ALL_RECORDS}\z"
    leading_fragment = when(
        col("quotes") != "\n", regexp_extract(text_in_quote, rf"\A{_RECORD}", 0)
    )
    chunk_schema = (
        "file string, chunk long, text string, quotes string, regular boolean"
    )
    return (
        lines_with_metadata.mapInArrow(build_chunks, chunk_schema)
        .withColumns(
            {c: concat(make_valid_utf8(c), lit("\n")) for c in ("text", "quotes")}
        )
        .withColumn("opens", ~col("quotes").rlike(complete_records_pattern))
        .withColumn(
            "stays_open", ~concat(lit('"'), "quotes").rlike(complete_records_pattern)
        )
        .withColumn("head_length", length(leading_fragment.otherwise("")) - 1)
        .drop("quotes")
    )


def _join_lines(lines: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")


def _find_continuation_chunks(chunks: DataFrame) -> DataFrame:
    """Find chunks that start inside a quote. ``owner`` is the chunk where that record began."""
    file_window = Window.partitionBy("file").orderBy("chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    stays_open = col("stays_open")
    # A chunk either resets the quote state to a fixed value, preserves it, or toggles it.
    n_toggles = count_if(opens & ~stays_open).over(preceding_window)
    reset_state = when(opens == stays_open, opens.cast("int") + col("flips"))
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_window), lit(0)
    )
    boundary_chunk_id = when(~col("continues") | (col("head_length") > 0), col("chunk"))
    return (
        chunks.withColumn("flips", n_toggles)
        .withColumn("continues", (last_reset_state + col("flips")) % 2 == 1)
        .withColumn("owner", F.max(boundary_chunk_id).over(preceding_window))
        .withColumn(
            "closes",
            F.max(boundary_chunk_id).over(Window.partitionBy("file")) >= col("chunk"),
        )
        .where("continues")
        .select(*_CHUNK_KEYS, "owner", "closes")
    )


def _align_to_record_boundaries(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the chunks aligned to record boundaries, and the chunks inside an unclosed quote."""
    continuations = materialize(_find_continuation_chunks(chunks))
    if continuations.isEmpty():
        return chunks, chunks.limit(0)
    annotated_chunks = lookup_join(
        chunks, continuations, _CHUNK_KEYS, "left"
    ).withColumn(
        "n_moved",
        expr("if(owner is null, 0, if(head_length > 0, head_length, length(text)))"),
    )
    sorted_fragments = sort_array(
        collect_list(struct("chunk", left("text", "n_moved").alias("t")))
    )
    by_owner = annotated_chunks.where("closes").groupBy("file", "owner")
    suffixes = by_owner.agg(array_join(sorted_fragments["t"], "")).toDF(
        *_CHUNK_KEYS, "rest"
    )
    aligned_chunks = lookup_join(
        annotated_chunks, materialize(suffixes), _CHUNK_KEYS, "left"
    ).selectExpr(
        *_CHUNK_KEYS,
        "substring(text, n_moved + 1) || coalesce(rest, '') as text",
        "regular and owner is null as regular",
    )
    return aligned_chunks, annotated_chunks.where("not closes")


def _extract_headers(chunks: DataFrame) -> DataFrame:
    first_record = regexp_extract("text", rf"\A(?:\r?\n)*+({_RECORD})", 1).alias("line")
    header_candidates = chunks.select(*_CHUNK_KEYS, first_record).where("line <> ''")
    return (
        header_candidates.groupBy("file")
        .agg(
            F.min("chunk").alias("header_chunk"), min_by("line", "chunk").alias("line")
        )
        .selectExpr(
            "file",
            "header_chunk",
            f"{split_fields_sql(_strip_line_ending_sql('line'))} as header",
        )
    )


def _parse_regular(
    names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse regular chunks with Arrow, skipping records with the wrong field count.

    The ``places`` column gives the field index of each output column; -1 produces nulls.
    """
    for chunk in (row for batch in batches for row in zip(*batch.columns, strict=True)):
        text, n_fields, positions, has_header = (value.as_py() for value in chunk)
        # Prepend an empty line so Arrow doesn't strip a byte-order mark from the first value.
        content = f"\n{text}".encode()
        field_names = list(map(str, range(n_fields)))
        column_types = dict.fromkeys(field_names, pa.string())
        records = csv.read_csv(
            pa.BufferReader(content),
            csv.ReadOptions(
                column_names=field_names, block_size=len(content), use_threads=False
            ),
            csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=lambda _: "skip"
            ),
            csv.ConvertOptions(
                column_types=column_types, null_values=[""], strings_can_be_null=True
            ),
        ).slice(int(has_header))
        columns = [*records.columns, pa.nulls(len(records), pa.string())]
        yield from pa.table(
            [columns[position] for position in positions], names
        ).to_batches()


def _records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into records, excluding the header.

    Record splitting avoids lambda expressions so Spark can use code generation for that step.
    """
    record_pattern = literal(rf"\G(?:\r?\n)*+({_FIELDS})\n")
    strip_cr_sql = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return (
        chunks.selectExpr(
            "*",
            f"posexplode(regexp_extract_all(text, {record_pattern})) as (place, line)",
        )
        .where("chunk > header_chunk or place > 0")
        .withColumn("record", expr(strip_cr_sql))
        # Explode a one-element array so the optimizer doesn't inline the split at each reference.
        .withColumn("fields", expr(f"explode(array({split_fields_sql('record')}))"))
    )


def _strip_line_ending_sql(line: str) -> str:
    return rf"left({line}, length({line}) - if(endswith({line}, '\r\n'), 2, 1))"
