"""Mix sources to target weights in fixed-length blocks using only DataFrame functions.

1. Concatenate the words of each source and split them into numbered blocks.
2. Assign a source to every slot of every output shard by sampling without replacement from a pool
   with one entry (``ticket``) per block required from a source. A shard's counts are therefore
   multinomial, conditioned on the source totals.
3. Give a source's n-th slot the n-th block of a per-source pseudorandom permutation, reshuffled
   every epoch, so no block is repeated before all others have been used.
4. Join slots to blocks on source and block index.

These steps operate on spans of word indexes. The text is only shuffled when it is requested.

Words are delimited by ASCII whitespace; null or blank text has none and is never sampled. A null
source is treated like any other. Every row is a separate document, even if it is a duplicate or has
no id. The mix is deterministic for the same rows and seed, regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelwright.errors import ConfigError
from panelwright.llm.documents import (
    ROW_KEY,
    WHITESPACE_CHARS,
    doc_id,
    pack_rows,
    row_key,
    unpack_rows_with_text,
)
from panelwright.llm.permutation import permute_index
from panelwright.operators.lookup import lookup_join, salted_join
from panelwright.operators.ordering import add_running_totals
from panelwright.sources.scratch import ScratchDirectory

_WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
_TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``scale`` times the corpus's words, up to ``max_epochs`` per source."""

    scale: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ConfigError(
                "scale may not be negative, and all counts must be at least 1"
            )


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    ``sources`` has each ``source`` with its ``source_size`` and ``target`` in words. ``documents``
    has each row's ``size`` and its ``offset`` within its source. ``blocks`` has one row per
    ``slot``, with its ``shard``, ``source``, ``epoch``, ``block`` index and document ``segments``.
    Only the last block sampled from a source in each epoch may be partial.
    """

    sources: DataFrame
    documents: DataFrame
    blocks: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_counts = (
            self._segments().groupBy("serial").agg(F.sum("n_words").alias("taken"))
        )
        n_sampled = coalesce("taken", lit(0)).alias("taken")
        docs_with_counts = self.documents.join(sampled_counts, "serial", "left")
        return docs_with_counts.select(
            "doc_id", "size", "source_size", "target", n_sampled, "source"
        )

    def token_blocks(self, docs: DataFrame) -> DataFrame:
        """Return the ``words`` of each ``shard`` and ``slot``, given the mix's input ``docs``."""
        segments = collect_list(
            struct("shard", "slot", "position", "first_word", "n_words")
        )
        segments_by_row = (
            self._segments().groupBy(*ROW_KEY, "serial").agg(segments.alias("uses"))
        )
        rows = self._with_rows(segments_by_row, docs.select("doc_id", "text", "source"))
        segments_with_words = transform(
            "uses", lambda s: s.withField("words", _slice_segment_words("words", s))
        )
        sorted_segments = sort_array(collect_list(struct("position", "words")))
        return (
            rows.withColumn(
                "words", regexp_extract_all("row.text", lit(_WORD_PATTERN), 0)
            )
            .select("row.source", inline(segments_with_words))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_segments["words"]).alias("words"))
        )

    def mixed_documents(self, docs: DataFrame) -> DataFrame:
        """Return each of the mix's input ``docs`` once per epoch in which it was sampled.

        If an epoch samples only some blocks of a document, the text keeps just those words and
        their trailing whitespace, and ``n_chars`` is recomputed if present. Rows with the same id,
        text and source all take their other columns from an arbitrary one of those rows.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words"))).alias("spans")
        is_whole = (F.sum("n_words") == F.max("size")).alias("is_whole")
        doc_epochs = (
            self._segments().groupBy(*ROW_KEY, "serial", "epoch").agg(spans, is_whole)
        )
        parts = regexp_extract_all(
            "row.text", lit(f"{_WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
        )
        # The explode prevents Spark from re-splitting the text for every span.
        rows = self._with_rows(doc_epochs, docs).withColumn(
            "parts", explode(array(when(~col("is_whole"), parts)))
        )
        sampled_text = array_join(
            flatten(transform("spans", lambda s: _slice_segment_words("parts", s))), ""
        )
        return unpack_rows_with_text(
            rows, when(col("is_whole"), col("row.text")).otherwise(sampled_text)
        )

    def _segments(self) -> DataFrame:
        return self.blocks.select("shard", "slot", "epoch", inline("segments"))

    def _with_rows(self, samples: DataFrame, docs: DataFrame) -> DataFrame:
        """Join the packed ``row`` to each sample, salting to avoid skew from duplicated rows."""
        deduplicated = pack_rows(docs, "source").dropDuplicates(ROW_KEY)
        return salted_join(
            samples,
            deduplicated,
            ROW_KEY,
            counts=self.documents.groupBy(*ROW_KEY).count(),
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    ranked = add_running_totals(sources, [], [_source_key()], ["one"])
    weights = lit([float(weight) for weight in cycle])
    weight_index = pmod(col("running_one") - 1, lit(len(cycle))).cast("int")
    return ranked.select("source", get(weights, weight_index).alias("weight"))


def draw_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings | None = None
) -> Mix:
    """Sample a mix of ``docs`` by the ``weight`` of each ``source``; unlisted sources get weight 0.

    The word budget is allocated by weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed. Each source contributes its target, rounded to whole words.
    """
    settings = settings or MixSettings()
    scratch = ScratchDirectory(docs.sparkSession, "mix")
    size = (
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = monotonically_increasing_id().alias("serial")
    doc_sizes = scratch.save(
        docs.select(doc_id(), *row_key("source"), "source", size, row_id)
    )
    sources = scratch.save(_with_targets(doc_sizes, weights, settings, scratch))

    sort_hash = xxhash64(lit(settings.seed), *ROW_KEY)
    running_sizes = add_running_totals(
        doc_sizes, ["source"], [sort_hash, *ROW_KEY, "serial"], ["size"]
    )
    offset = (col("running_size") - col("size")).alias("offset")
    doc_offsets = running_sizes.select(*doc_sizes.columns, _source_key(), offset)
    documents = scratch.save(
        lookup_join(doc_offsets, sources.drop("source"), ["source_key"])
    )

    # Without the hint, Spark would estimate the slots from the small sources table and broadcast them.
    slots = _pick_blocks(_draw_sources(sources, settings), settings).hint("merge")
    slot_blocks = slots.join(
        _pack_blocks(documents, settings.block_words), ["source_key", "block"]
    )
    blocks = slot_blocks.select(
        "shard", "slot", "source", "epoch", "block", _truncate_to_quota()
    )
    return Mix(sources.drop("source_key"), documents, scratch.save(blocks))


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts the null source last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _with_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    settings: MixSettings,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute source targets by water-filling, until uncapped sources use the remaining budget."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source", _source_key()).agg(
        F.sum("size").alias("source_size")
    )
    sources = scratch.save(source_sizes.join(source_weights, "source_key", "left"))
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("source_size") * settings.max_epochs

    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * settings.scale - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(weight * level, cap).alias("target")
            return sources.select("source", "source_key", "source_size", target)
        level = next_level


def _pack_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Pack each source's documents into blocks, each holding an array of document ``segments``."""
    start = col("offset")
    stop = col("offset") + col("size")
    blocks = sequence(_div(start, block_words), _div(stop - 1, block_words))
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    segment = struct(
        (segment_start - block_start).alias("position"),
        *("doc_id", *ROW_KEY, "serial", "size"),
        (segment_start - start).alias("first_word"),
        (least(stop, block_start + block_words) - segment_start).alias("n_words"),
    )
    return (
        documents.where("size > 0")
        .withColumn("block", explode(blocks))
        .groupBy("source_key", "block")
        .agg(sort_array(collect_list(segment)).alias("segments"))
    )


def _draw_sources(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign slots to sources and return the ``slots`` and their ``count`` per source and shard."""
    size = col("source_size")
    quota = col("quota")
    block_words = settings.block_words
    n_blocks = _div(quota, size) * _ceil_div(size, block_words) + _ceil_div(
        quota % size, block_words
    )
    quotas = sources.withColumn("quota", F.round("target").cast("long")).where(
        "quota > 0"
    )
    pool = add_running_totals(
        quotas.withColumn("tickets", n_blocks), [], ["source_key"], ["tickets"]
    )

    # Explode in two stages so that a large source's entries are spread across many tasks.
    last_index = col("running_tickets") - 1
    chunk_starts = sequence(
        last_index - col("tickets") + 1, last_index, lit(_TICKETS_PER_ROW)
    )
    pool_indexes = sequence(
        "bundle", least(col("bundle") + _TICKETS_PER_ROW - 1, last_index)
    )
    slot = permute_index(col("ticket"), col("total_tickets"), lit(settings.seed))
    shard = _div(col("slot"), settings.blocks_per_shard).alias("shard")
    return (
        pool.withColumn("bundle", explode(chunk_starts))
        .repartition("bundle")
        .withColumn("ticket", explode(pool_indexes))
        .withColumn("slot", slot)
        .groupBy("source_key", "source", "source_size", "quota", shard)
        .agg(sort_array(collect_list("slot")).alias("slots"), count("*").alias("count"))
    )


def _pick_blocks(slot_counts: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each slot an ``epoch`` and ``block``, with its source's remaining quota as ``room``.

    A source's partial last block stays at the end of every epoch, so all earlier blocks are full.
    """
    size = col("source_size")
    block_words = settings.block_words
    draw_index = col("running_count") - col("count") + col("rank")
    step = col("turn")
    n_full = _div(size, block_words)
    key = xxhash64(lit(settings.seed), "source_key", "epoch")
    return (
        add_running_totals(slot_counts, ["source_key"], ["shard"], ["count"])
        .select("*", posexplode("slots").alias("rank", "slot"))
        .withColumn("epoch", _div(draw_index, _ceil_div(size, block_words)))
        .withColumn("turn", draw_index % _ceil_div(size, block_words))
        .withColumn(
            "block",
            when(step < n_full, permute_index(step, n_full, key)).otherwise(step),
        )
        .withColumn("room", col("quota") - col("epoch") * size - step * block_words)
    )


def _truncate_to_quota() -> Column:
    """Truncate a block's segments to its source's remaining quota."""

    def truncate_segment(segment: Column) -> Column:
        remaining = col("room") - segment["position"]
        return segment.withField("n_words", least(segment["n_words"], remaining))

    return F.filter(
        transform("segments", truncate_segment), lambda s: s["n_words"] > 0
    ).alias("segments")


def _slice_segment_words(words_col: str, segment: Column) -> Column:
    return F.slice(
        words_col,
        (segment["first_word"] + 1).cast("int"),
        segment["n_words"].cast("int"),
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + divisor - 1, divisor)
