"""Hamming distance similarity search over 64-bit fingerprints, using the pigeonring principle.

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d``
bits, there is a starting segment from which every chain of ``l`` consecutive segments contains at
most ``l * d / m`` differing bits (Qin and Xiao, 2018).

At least ``m - d`` segments match exactly, and the chain thresholds allow only a few placements of
the first ones. Each placement defines a *chain filter*, indexed by the ``route`` column. Two
fingerprints are a candidate pair only if they agree on a filter's exact-match segments, and their
full distance is computed only if every chain is within its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from panelwright.errors import ConfigError
from panelwright.llm.arrays import lengths_to_offsets, ragged_range, run_bounds
from panelwright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    numbers,
    rebatch_by_group,
)
from panelwright.llm.components import EDGE_SCHEMA, stars
from panelwright.operators.lookup import salted_join
from panelwright.runtime import repartition_small_scan
from panelwright.sources.scratch import ScratchDirectory

FINGERPRINT_BITS = 64
EXACT_MATCH_SEGMENTS = 3
TILE_SIZE = 1000

_PAIRS_PER_BATCH = 2**19


@dataclass(frozen=True)
class ChainFilter:
    """An exact-match bitmask, and chains of increasing length as (bitmask, max differing bits)."""

    clean: int
    chains: tuple[tuple[int, int], ...]


def build_chain_filters(
    max_distance: int, n_exact_segments: int = EXACT_MATCH_SEGMENTS
) -> list[ChainFilter]:
    """Build chain filters such that every pair within ``max_distance`` passes at least one.

    More exact-match segments give more filters and smaller buckets. At distance 4, three segments
    give 35 filters of about 27 bits each.
    """
    m = max_distance + n_exact_segments
    if max_distance < 0 or n_exact_segments < 1 or m > FINGERPRINT_BITS:
        raise ConfigError(
            f"distance {max_distance} leaves no {n_exact_segments} clean segments"
        )
    segments = [
        2 ** (FINGERPRINT_BITS * (i + 1) // m) - 2 ** (FINGERPRINT_BITS * i // m)
        for i in range(m)
    ]
    thresholds = [length * max_distance // m for length in range(1, m + 1)]

    def is_feasible(exact_positions: Sequence[int]) -> bool:
        mismatch_counts = accumulate(
            pos not in exact_positions for pos in range(exact_positions[-1])
        )
        return all(
            n_mismatches <= thresholds[pos]
            for pos, n_mismatches in enumerate(mismatch_counts)
        )

    filters = []
    for start in range(m):
        ring = segments[start:] + segments[:start]
        chains = tuple(zip(accumulate(ring), thresholds, strict=True))[:-1]
        for exact_positions in filter(
            is_feasible, combinations(range(m), n_exact_segments)
        ):
            filters.append(
                ChainFilter(sum(ring[pos] for pos in exact_positions), chains)
            )
    return filters


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    scratch: ScratchDirectory,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges connecting the distinct ``fingerprint`` values within ``max_distance``.

    Buckets larger than ``tile_size`` are split into tiles and each tile pair is searched
    independently, so no task holds a large bucket and no pair is missed. Tasks return spanning
    stars, which give the same connected components as the full set of close pairs.
    """
    filters = build_chain_filters(max_distance)
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in _to_signed_int64([f.clean for f in filters])
        )
    )
    bucketed_df = (
        repartition_small_scan(fingerprints_df.select("fingerprint"))
        .select("fingerprint", posexplode(masks).alias("route", "mask"))
        .selectExpr(
            "fingerprint", "route", "xxhash64(route, fingerprint & mask) as bucket"
        )
    )
    counts_df = scratch.save(bucketed_df.groupBy("bucket").count().where("count > 1"))
    tile_counts_df = counts_df.select(
        "bucket", ceil(col("count") / tile_size).alias("n_tiles")
    )
    tiled_df = (
        salted_join(bucketed_df, tile_counts_df, ["bucket"], counts=counts_df)
        .withColumn("tile", pmod(xxhash64("fingerprint"), col("n_tiles")))
        .withColumn("other", explode(sequence(lit(0), col("n_tiles") - 1)))
        .selectExpr(
            "route",
            "bucket",
            "least(tile, other) * n_tiles + greatest(tile, other) as tile_pair",
            "int(sign(tile - other)) as side",
            "fingerprint",
        )
        .repartition("bucket", "tile_pair")
        .sortWithinPartitions("route", "bucket", "tile_pair", "side")
    )
    return map_batches(
        tiled_df,
        partial(_search_buckets, ways=filters, max_distance=max_distance),
        EDGE_SCHEMA,
    )


def _search_buckets(
    batches: Batches, ways: Sequence[ChainFilter], max_distance: int
) -> Iterator[Columns]:
    keys = ["route", "bucket", "tile_pair"]
    for batch in rebatch_by_group(batches, keys):
        filter_idx, side, fingerprint = numbers(batch, "route", "side", "fingerprint")
        group_bounds = run_bounds(*numbers(batch, *keys))
        side_bounds = run_bounds(*numbers(batch, *keys), side)
        # Within a tile, a row's candidates are the rows after it. Across two tiles, they are the
        # rows of the second tile.
        first_candidate = np.where(
            side == 0,
            np.arange(len(side)) + 1,
            np.repeat(side_bounds[1:], np.diff(side_bounds)),
        )
        n_candidates = (
            np.repeat(group_bounds[1:], np.diff(group_bounds)) - first_candidate
        )
        pair_batch_ids = lengths_to_offsets(n_candidates)[:-1] // _PAIRS_PER_BATCH
        for start, stop in pairwise(run_bounds(filter_idx, pair_batch_ids)):
            left = np.repeat(fingerprint[start:stop], n_candidates[start:stop])
            right = fingerprint[
                ragged_range(first_candidate[start:stop], n_candidates[start:stop])
            ]
            match_idx = find_close_pairs(
                (left ^ right).view(np.uint64), ways[filter_idx[start]], max_distance
            )
            if len(match_idx):
                yield stars(left[match_idx], right[match_idx])


def find_close_pairs(
    diff_bits: np.ndarray, chain_filter: ChainFilter, max_distance: int
) -> np.ndarray:
    """Return the indices of pairs that pass every chain threshold and the full distance check."""
    indices = np.arange(len(diff_bits))
    for chain_mask, threshold in chain_filter.chains:
        within_threshold = (
            np.bitwise_count(diff_bits & np.uint64(chain_mask)) <= threshold
        )
        indices = indices[within_threshold]
        diff_bits = diff_bits[within_threshold]
    return indices[np.bitwise_count(diff_bits) <= max_distance]


def _to_signed_int64(values: Sequence[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()
