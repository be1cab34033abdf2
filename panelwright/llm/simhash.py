"""Group near-duplicate documents by their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from panelwright.errors import ConfigError
from panelwright.llm.batches import Batches, Columns, map_batches, split_batches
from panelwright.llm.components import connected_components
from panelwright.llm.documents import ROW_KEY, doc_id, pack_rows, row_key, text_bytes
from panelwright.llm.pigeonring import FINGERPRINT_BITS, TILE_SIZE, find_hamming_edges
from panelwright.llm.words import iter_word_chunks
from panelwright.operators.lookup import salted_join
from panelwright.runtime import repartition_small_scan
from panelwright.sources.scratch import ScratchDirectory

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each connected
    component is labelled with its smallest document ID. No matching pair is missed. Fingerprints
    are deduplicated first, so any number of copies adds only one entry to the search.

    Null or blank text has fingerprint 0 and is matched like any other. Null IDs are ignored when
    labelling, so a component with only null IDs gets null. Duplicate input rows are preserved.
    """
    scratch = ScratchDirectory(docs.sparkSession, "simhash")
    fingerprints_df = scratch.save(_compute_fingerprints(docs, shingle_words))
    distinct_df = _assign_component_roots(
        fingerprints_df, max_distance, tile_size, scratch
    )
    component_ids_df = distinct_df.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    lookup_df = salted_join(
        distinct_df.select("fingerprint", "root"), component_ids_df, ["root"]
    ).drop("root")
    labelled_df = salted_join(
        fingerprints_df.drop(*ROW_KEY), lookup_df, ["fingerprint"], counts=distinct_df
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ID in each group from :func:`near_duplicate_groups`.

    Null IDs sort last. Among rows with the same ID and text, an arbitrary one is kept.
    """
    scratch = ScratchDirectory(docs.sparkSession, "simhash")
    distinct_df = _assign_component_roots(
        _compute_fingerprints(docs, shingle_words), max_distance, TILE_SIZE, scratch
    )
    canonical_df = distinct_df.groupBy("root").agg(F.min("first").alias("first"))
    canonical_keys_df = scratch.save(canonical_df.select("first.doc", "first.variant"))
    scratch.release(distinct_df)
    return (
        pack_rows(docs)
        .dropDuplicates(ROW_KEY)
        .join(canonical_keys_df, ROW_KEY, "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII spaces, and only A to Z are lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_shingle_batches(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    words, n_words = [], 0
    for chunk in iter_word_chunks(text):
        words = words[max(0, len(words) - width + 1) :] + chunk
        n_words += len(chunk)
        yield map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    if 0 < n_words < width:
        yield iter([b" ".join(words)])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ConfigError("a shingle needs at least one word")
    texts_df = repartition_small_scan(docs.select(doc_id(), *row_key(), text_bytes()))
    schema = "doc_id long, doc long, variant long, fingerprint long"
    return map_batches(
        texts_df, partial(_fingerprint_batches, shingle_words=shingle_words), schema
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for batch in split_batches(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch["doc_id"], batch["doc"], batch["variant"], fingerprints


def _assign_component_roots(
    fingerprints_df: DataFrame,
    max_distance: int,
    tile_size: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each distinct fingerprint's row ``count``, ``first`` row and component ``root``."""
    first_row = F.min(struct(*ROW_KEY, "doc_id")).alias("first")
    distinct_df = scratch.save(
        fingerprints_df.groupBy("fingerprint").agg(count("*").alias("count"), first_row)
    )
    roots_df = connected_components(
        find_hamming_edges(distinct_df, max_distance, scratch, tile_size), scratch
    )
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    result_df = scratch.save(
        joined_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    scratch.release(distinct_df, roots_df)
    return result_df
