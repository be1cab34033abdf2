"""Parse CSV documents stored in a string column, each with its own header.

Spark's ``from_csv`` requires one schema for all rows, so documents are parsed with array functions
instead. Each document is parsed within its own row, without a shuffle.

A leading byte-order mark is ignored, lines end in LF or CRLF, empty lines are skipped, and
fields may be double-quoted within a line. The first line is the header. A later line is a
*record* if it has as many fields as the header, and a *bad line* otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    expr,
    map_from_arrays,
    posexplode,
    size,
    transform,
)

from panelwright.functions.expressions import array_of, literal, quoted

_BYTE_ORDER_MARK = literal("\\A\ufeff")
_LINE_END = literal(r"\r?\n")
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = literal(rf'\G("{QUOTED_TEXT}"(?=,)|[^,]*+),')
_QUOTED_FIELD = literal(rf'\A"{QUOTED_TEXT}"\z')


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a line into unquoted fields.

    Most lines contain no quotes and take the fast path, a plain split on commas.
    """
    unescape_sql = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquote_sql = f"""if(startswith(field, '"') and field rlike {_QUOTED_FIELD}, {unescape_sql}, field)"""
    quoted_split_sql = f"transform(regexp_extract_all({line} || ',', {_FIELD}), field -> {unquote_sql})"
    return f"""if(contains({line}, '"'), {quoted_split_sql}, split({line}, ','))"""


def split_documents(df: DataFrame, text_column: str) -> DataFrame:
    """Replace ``text_column`` with the array columns ``header``, ``records`` and ``bad_lines``.

    Each record is an array of fields. All three columns are empty for a null or empty document.
    """
    content_sql = (
        f"regexp_replace(coalesce({quoted(text_column)}, ''), {_BYTE_ORDER_MARK}, '')"
    )
    lines_sql = f"array_remove(split({content_sql}, {_LINE_END}), '')"
    parsed_lines_sql = f"transform({lines_sql}, line -> struct(line as text, {split_fields_sql('line')} as fields))"
    records_sql = (
        "filter(_lines, (line, i) -> i > 0 and size(line.fields) = _width).fields"
    )
    bad_lines_sql = "filter(_lines, line -> size(line.fields) <> _width).text"
    return (
        # Explode a one-element array so the optimizer doesn't inline the split at each reference.
        df.select("*", expr(f"explode(array({parsed_lines_sql})) as _lines"))
        .withColumn("header", expr("coalesce(get(_lines, 0).fields, array())"))
        .withColumn("_width", size("header"))
        .withColumns({"records": expr(records_sql), "bad_lines": expr(bad_lines_sql)})
        .drop(text_column, "_lines", "_width")
    )


def field_position(heading: str) -> str:
    """Build SQL for the first zero-based index of ``heading`` in the header, or -1 if absent."""
    return f"int(array_position(header, {literal(heading)})) - 1"


def align_records_by_header(
    documents: DataFrame,
    keep_columns: Sequence[str],
    column_mapping: Mapping[str, str],
    extras_column: str | None = None,
) -> DataFrame:
    """Return one row per record, numbered from 1 per document, resolving fields by header name.

    ``column_mapping`` maps header names to column names; empty or missing fields become null. If
    ``extras_column`` is given, it holds a map of all remaining header names to their values.
    """
    position_columns = {"_positions": array_of(map(field_position, column_mapping))}
    field_exprs = [
        f"nullif(get(_fields, _positions[{i}]), '') as {quoted(name)}"
        for i, name in enumerate(column_mapping.values())
    ]
    if extras_column:
        extra_names = array_except("header", array_of(map(literal, column_mapping)))
        extra_positions = transform(
            extra_names, lambda heading: array_position("header", heading)
        )
        position_columns["_others"] = map_from_arrays(extra_names, extra_positions)
        extras_sql = "transform_values(_others, (heading, place) -> element_at(_fields, int(place)))"
        field_exprs.append(f"{extras_sql} as {quoted(extras_column)}")
    return (
        documents.withColumns(position_columns)
        .select(
            *keep_columns,
            *position_columns,
            posexplode("records").alias("_index", "_fields"),
        )
        .selectExpr(*keep_columns, "_index + 1 as record_no", *field_exprs)
    )
