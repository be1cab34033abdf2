"""Finding passages of benchmark items in training documents, with DataFrame functions only.

The items' word windows form a hash set that is broadcast. Every window of every document probes it
where the document lies, and a hit counts only if its words are equal too. Only hits are shuffled.
If the set is too large to broadcast, a Bloom filter of bounded size goes in its place, and the
windows that pass it are verified by a salted join.

Words are runs of ASCII letters, digits and characters outside ASCII, with A to Z in lower case. An
item with fewer words than a window is one window, and one without words matches nothing. A null
text has no words. Items with a null id still hit but aren't listed, and repeated items count once.
Each document row is judged by its own text, whatever its id.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from panelwright.errors import ConfigError
from panelwright.llm.documents import (
    ROW_KEY,
    doc_id,
    pack_rows,
    row_key,
    unpack_rows_with_text,
)
from panelwright.operators.lookup import (
    MAX_BROADCAST_BYTES,
    measured_bytes,
    salted_join,
)
from panelwright.runtime import repartition_small_scan
from panelwright.sources.scratch import ScratchDirectory

WINDOW_WORDS = 10

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# The filter is a table of 64-bit cells, in one of which each hash sets a few bits.
_FILTER_BITS_PER_HASH = 3
_BROADCAST_BYTES_PER_CELL = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids``.

    ``hit_words`` are the numbers, from 0, of the words inside any occurrence of a window, and
    ``item_ids`` are the items that those windows come from. Both are sorted and may be empty.
    ``max_broadcast_bytes`` bounds the hash set or filter; it doesn't change the result.
    """
    hits = _find_hits_by_row(docs, benchmark, window, max_broadcast_bytes)
    n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    sized = docs.select(doc_id(), *row_key(), n_words.alias("n_words"))
    lists = (coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids"))
    return sized.join(hits, ROW_KEY, "left").select("doc_id", "n_words", *lists)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The rows in which no window of any item occurs."""
    hits = _find_hits_by_row(docs, benchmark, window, max_broadcast_bytes)
    return pack_rows(docs).join(hits, ROW_KEY, "left_anti").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """All rows, with each hit word and the separators after it cut out of the text.

    Everything else keeps its case and spacing. A column ``n_chars`` is brought up to date.
    """
    hits = _find_hits_by_row(docs, benchmark, window, max_broadcast_bytes)
    is_hit = col("hit_words").isNotNull()
    stretches = regexp_extract_all(
        "row.text", lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )
    rows = (
        pack_rows(docs)
        .join(hits, ROW_KEY, "left")
        .withColumn("parts", when(is_hit, stretches))
    )
    kept = array_except(sequence(lit(0), size("parts") - 1), "hit_words")
    cleaned = concat(
        regexp_extract("row.text", f"^[{_SEPARATORS}]*", 0),
        array_join(transform(kept, lambda number: get("parts", number)), ""),
    )
    return unpack_rows_with_text(rows, when(is_hit, cleaned).otherwise(col("row.text")))


def _normalized_words() -> Column:
    lower_case = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lower_case, lit(_WORD_PATTERN), 0).alias("words")


def _hash_windows(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """One row for each ``start`` and ``length`` of a window of ``words``, with its ``hash``.

    The lengths ascend and each hash extends the one before, so a start costs as many word hashes as
    its longest window has words. Only hashes made with the same ``lengths`` can be compared.
    """
    starts = sequence(lit(0), greatest(size("words") - lengths[0], lit(0)))
    rows = texts.withColumn("start", explode(starts))
    windows = []
    for shorter, length in pairwise([0, *lengths]):
        so_far = [col(f"hash_{shorter}")] if shorter else []
        added = (get("words", col("start") + step) for step in range(shorter, length))
        rows = rows.withColumn(f"hash_{length}", xxhash64(*so_far, *added))
        windows.append(expr(f"named_struct('length', {length}, 'hash', hash_{length})"))
    hashed = rows.select(*texts.columns, "start", inline(array(*windows)))
    return hashed.where(col("start") + col("length") <= size("words"))


def _extract_passage() -> Column:
    return F.slice("words", col("start") + 1, col("length"))


def _build_benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """The distinct windows as ``hash``, ``passage`` and ``item_ids``, and the lengths they have."""
    items = benchmark.select("item_id", _normalized_words()).where(size("words") > 0)
    own_length = least(size("words"), lit(window))
    lengths = sorted(items.agg(collect_set(own_length)).first()[0]) or [window]
    windows = _hash_windows(items, lengths).where(col("length") == own_length)
    by_passage = windows.groupBy("hash", _extract_passage().alias("passage"))
    return by_passage.agg(collect_set("item_id").alias("item_ids")), lengths


def _filter_candidate_windows(
    windows: DataFrame, known: DataFrame, max_bytes: int
) -> DataFrame:
    """The windows that pass a Bloom filter of the ``known`` hashes, each with its ``passage``."""
    n_cells = max(1, max_bytes // _BROADCAST_BYTES_PER_CELL)
    bits = (
        f"shiftleft(1L, int((hash >> {6 * i}) & 63))"
        for i in range(_FILTER_BITS_PER_HASH)
    )
    mask = expr(" | ".join(bits))
    cell = pmod(shiftright("hash", 6 * _FILTER_BITS_PER_HASH), lit(n_cells))
    cells = known.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    passes = (cell == col("cell")) & (col("bits").bitwiseAND(mask) == mask)
    passed = windows.join(broadcast(cells), passes, "left_semi")
    return passed.select(
        *ROW_KEY, "start", "length", "hash", _extract_passage().alias("passage")
    )


def _find_hits_by_row(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """The row keys of the documents with a hit, with their ``hit_words`` and ``item_ids``."""
    if window < 1:
        raise ConfigError("a window needs at least one word")
    scratch = ScratchDirectory(docs.sparkSession, "decontamination")
    known, lengths = _build_benchmark_windows(benchmark, window)
    steps = [known := scratch.save(known)]

    texts = repartition_small_scan(docs.select(*row_key(), "text"))
    windows = _hash_windows(texts.select(*ROW_KEY, _normalized_words()), lengths)
    if measured_bytes(known) <= max_broadcast_bytes:
        # Not written as an equality, which would become a join key and be built for every window.
        verified = array_contains(array("passage"), _extract_passage())
        hits = windows.join(broadcast(known), "hash").where(verified)
    else:
        steps.append(
            scratch.save(_filter_candidate_windows(windows, known, max_broadcast_bytes))
        )
        hits = salted_join(steps[-1], known, ["hash", "passage"])

    covered = sequence("start", col("start") + col("length") - 1)
    by_row = hits.groupBy(*ROW_KEY).agg(
        _collect_array_union(covered).alias("hit_words"),
        _collect_array_union(col("item_ids")).alias("item_ids"),
    )
    saved = scratch.save(by_row)
    scratch.release(*steps)
    return saved


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
