import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from panelwright.llm import words
from panelwright.llm.components import connected_components
from panelwright.llm.pigeonring import (
    find_close_pairs,
    find_hamming_edges,
    build_chain_filters,
)
from panelwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from panelwright.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
    split,
)
from tests.support import bag, table


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    unsigned_hash = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return unsigned_hash - (unsigned_hash >> 63 << 64)


def brute_force_clusters(fingerprints, max_distance=4):
    """Map each fingerprint to the minimum of its connected component by Hamming distance."""
    roots = {fp: fp for fp in fingerprints}
    for a, b in combinations(roots, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and roots[a] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = {fp: low if root == high else root for fp, root in roots.items()}
    return roots


@pytest.fixture(scope="module")
def rows():
    edited_words = split(generate_text(0, 300))
    versions = []
    for step in range(60):
        edited_words[step * 37 % 300] = f"edit{step}"
        versions.append((100 - step, " ".join(edited_words)))
    duplicates = [(doc_id, generate_text(1, 30)) for doc_id in range(200, 600)]
    short_rows = [(1, "Two  WORDS"), (2, "two\nwords"), (3, "É"), (4, "é")]
    return [*versions, *duplicates, *short_rows, *make_edge_case_rows()]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = brute_force_clusters(fingerprints)
    ids = [doc_id for doc_id, _ in rows]
    id_root_pairs = sorted(
        (i, roots[fp]) for i, fp in zip(ids, fingerprints, strict=True) if i is not None
    )
    min_id_by_root = {root: doc_id for doc_id, root in reversed(id_root_pairs)}
    return [
        (i, fp, min_id_by_root.get(roots[fp]))
        for i, fp in zip(ids, fingerprints, strict=True)
    ]


def test_groups_match_brute_force(spark, rows, expected):
    assert (
        len({fp for _, fp, _ in expected}) > len({group for *_, group in expected}) + 10
    )
    assert bag(near_duplicate_groups(documents(spark, rows))) == Counter(expected)


def test_retains_exactly_one_row_per_group(spark, rows, expected):
    docs = documents(spark, rows)
    retained_rows = collect_retained_rows(drop_near_duplicates(docs), docs)
    assert set(retained_rows) <= set(rows)
    roots = brute_force_clusters([fp for _, fp, _ in expected])
    min_id_by_root = {roots[fp]: group for _, fp, group in expected}
    assert bag(
        (roots[reference_simhash(text)], doc_id) for doc_id, text in retained_rows
    ) == bag(min_id_by_root.items())


def test_shingles_span_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(words, "_CHUNK_BYTES", 5)
    for text in (generate_text(0, 200), "first       second      third", "a b c d"):
        assert fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_chain_filters_cover_all_differences_within_distance(distance):
    bit_combinations = (
        combinations([1 << bit for bit in range(64)], n) for n in range(distance + 1)
    )
    uncovered = np.array(
        [sum(bits) for group in bit_combinations for bits in group], np.uint64
    )
    for chain_filter in build_chain_filters(distance):
        candidates = np.flatnonzero(uncovered & np.uint64(chain_filter.clean) == 0)
        uncovered = np.delete(
            uncovered,
            candidates[find_close_pairs(uncovered[candidates], chain_filter, distance)],
        )
    assert not len(uncovered)


def test_chain_filter_prunes_most_random_candidates_before_verification():
    chain_filter = build_chain_filters(4)[0]
    random_diffs = np.random.default_rng(0).integers(
        2**64, size=10_000, dtype=np.uint64
    )
    assert (
        len(
            find_close_pairs(
                random_diffs & ~np.uint64(chain_filter.clean), chain_filter, 64
            )
        )
        < 10
    )


def test_tiling_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(0)
    scratch = ScratchDirectory(spark, "test")
    fingerprints = {
        -5 ^ sum(1 << bit for bit in rng.sample(range(22), 7)) for _ in range(150)
    }
    fingerprints_df = table(spark, "fingerprint long", *zip(fingerprints))
    components_df = connected_components(
        find_hamming_edges(fingerprints_df, 4, scratch, tile_size=20), scratch
    )
    roots = brute_force_clusters(fingerprints)
    assert 10 < len(set(roots.values())) < 100
    assert bag(components_df) == bag(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_long_chains_across_partitions_form_one_component_each(spark, many_partitions):
    nodes = random.Random(0).sample(range(-500, 500), 120)
    chains = nodes[:80], nodes[80:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges_df = table(
        spark, "node long, root long", *edges, *edges[:9], (777, 777)
    ).repartition(8)
    components_df = connected_components(
        edges_df, ScratchDirectory(spark, "test"), links_per_task=10
    )
    assert bag(components_df) == bag(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
