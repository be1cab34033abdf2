import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.llm import suffix_sort
from panelwright.llm.arrays import lengths_to_offsets
from panelwright.llm.suffix_dedup import remove_repeated_bytes
from panelwright.llm.suffix_sort import repeated_extents, sort_suffixes
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    find_marked_spans,
)


def brute_force_suffix_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if substring_counts[text[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = True
        yield doc_id, len(text), find_marked_spans(duplicate_mask), np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()


def assert_matches_reference(spark, rows, min_length, **options):
    result = remove_repeated_bytes(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert Counter(actual) == Counter(brute_force_suffix_dedup(rows, min_length))


def common(a, b):
    return len(os.path.commonprefix([a, b]))


def assert_valid_suffix_array(text, **options):
    n = len(text)
    data = np.frombuffer(text, np.uint8)
    group_ids = np.zeros(n)
    result = sort_suffixes(data, np.arange(n), np.full(n, n), group_ids, **options)
    expected = sorted(text[i:] for i in range(n))
    assert [text[i:] for i in result.order] == expected
    assert list(result.common) == [-1, *map(common, expected, expected[1:])]


@given(st.text("ab\x00é", min_size=1, max_size=60))
@settings(deadline=None, max_examples=40)
def test_sort_suffixes_returns_suffix_and_lcp_arrays(text):
    assert_valid_suffix_array(text.encode())


def test_sort_retries_on_hash_collision(monkeypatch):
    attempts = []
    original_mergesort = suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort,
        "_mergesort",
        lambda *args: attempts.append(1) or original_mergesort(*args),
    )
    for seed in range(5):
        assert_valid_suffix_array(generate_text(seed, 6, "abc").encode(), modulus=251)
    assert len(attempts) > 5


@given(
    st.lists(st.tuples(st.integers(0, 1), *[st.text("ab", max_size=6)] * 2), min_size=1)
)
@settings(deadline=None, max_examples=60)
def test_repeated_extents_match_all_pairs_comparison(records):
    records.sort(key=lambda record: record[0])
    groups, left_parts, right_parts = zip(*records, strict=True)
    texts = list(map(str.__add__, left_parts, right_parts))
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = lengths_to_offsets([*map(len, texts)])
    anchor_offsets = np.array([*map(len, left_parts)])
    left_extents, right_extents = repeated_extents(
        data, offsets, anchor_offsets, np.array(groups), 4
    )
    for i, (group, left, right) in enumerate(records):
        candidates = [
            other for j, other in enumerate(records) if j != i and other[0] == group
        ]
        matches = [
            (common(left[::-1], a[::-1]), common(right, b)) for _, a, b in candidates
        ]
        long_matches = [(0, 0), *(match for match in matches if sum(match) >= 4)]
        assert [left_extents[i], right_extents[i]] == np.max(
            long_matches, axis=0
        ).tolist()


def test_handles_edge_cases_and_duplicates_at_length_threshold(spark):
    passage = generate_text(1, 100, "abcdefgh")
    rows = [
        (1, "<" + passage[:200] + ">"),
        (2, "[" + passage[:200] + "]"),
        (3, "<" + passage[201:400] + ">"),
        (4, "[" + passage[201:400] + "]"),
        (5, "=" * 200),
        (6, "-" * 201),
        (7, generate_text(7, 45) + "!" + generate_text(7, 45)),
        *((doc_id, generate_text(8, 20)) for doc_id in range(8, 14)),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, 200)


def test_deduplicates_skewed_passage_across_tasks(spark, many_partitions):
    passage = generate_text(0, 60)
    excerpts = [passage[i % 7 : 150 + i] for i in range(90)]
    rows = [
        (i, f"{generate_text(i % 31, 25)} {excerpt} {generate_text(i % 29, 25)}")
        for i, excerpt in enumerate(excerpts)
    ]
    assert_matches_reference(spark, [*rows, *[(99, passage)] * 30], 200, group_size=12)


@pytest.mark.parametrize("length", [1, 12])
def test_matches_reference_with_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(40)]
    assert_matches_reference(spark, [*rows, (40, "c")], length, group_size=30)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 200)
