import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.llm import jobs, jobs_sql
from panelwright.llm.arrays import SpanHasher, mix64
from panelwright.llm.recompression import exact_window_ids, recompress, window_symbols
from panelwright.llm.substring_dedup import remove_repeated_words
from tests.llm.corpus import (
    create_corpus_views,
    documents,
    make_edge_case_rows,
    generate_text,
    find_marked_spans,
    split,
)
from tests.support import assert_same_rows, get_data_dir

TOKENS = st.lists(st.integers(1, 3), max_size=40)


def brute_force_substring_dedup(rows, window):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split(text)) for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs):
        for i in range(len(words) - window + 1):
            min_rank_by_window.setdefault(tuple(words[i : i + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs, strict=True):
        duplicate_mask = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            if min_rank_by_window[tuple(words[i : i + window])] < rank:
                duplicate_mask[i : i + window] = True
        deduped_text = " ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(words), find_marked_spans(duplicate_mask), deduped_text


def assert_matches_reference(spark, rows, window, **options):
    result = remove_repeated_words(documents(spark, rows), window, **options).collect()
    actual = [(r.doc_id, r.n_words, tuple(map(tuple, r.spans)), r.kept) for r in result]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, window))


def hash_tokens(tokens):
    return mix64(np.array(tokens, np.uint64))


@given(
    TOKENS,
    st.lists(st.integers(1, 4), min_size=30),
    TOKENS,
    st.sampled_from([7, 13, 30]),
)
@settings(deadline=None, max_examples=150)
def test_window_symbols_are_context_independent(prefix, passage, suffix, window):
    standalone = window_symbols(hash_tokens(passage), window, SpanHasher())
    in_context = window_symbols(
        hash_tokens(prefix + passage + suffix), window, SpanHasher()
    )
    assert list(in_context[len(prefix) :][: len(standalone)]) == list(standalone)


@pytest.mark.parametrize("n_letters", [2, 3, 50])
def test_identical_windows_have_same_symbol_in_long_text(n_letters):
    rng = np.random.default_rng(n_letters)
    phrases = [rng.integers(n_letters, size=rng.integers(1, 9)) for _ in range(12)]
    tokens = np.concatenate([phrases[i] for i in rng.integers(12, size=20_000)])
    symbols = window_symbols(hash_tokens(tokens + 1), 13, SpanHasher())
    window_ids = exact_window_ids(tokens, np.arange(len(symbols)), 13)
    assert (
        len(set(zip(window_ids, symbols, strict=True)))
        == len(set(window_ids))
        < len(window_ids)
    )


def test_recompression_shortens_text_and_adjacent_windows_share_symbols():
    tokens = hash_tokens(np.random.default_rng(0).integers(1, 1000, 5000))
    assert len(recompress(tokens, 3).names) < len(tokens) / 2
    assert len(recompress(hash_tokens([7] * 100), 1).names) == 1
    assert len(set(window_symbols(tokens, 13, SpanHasher()))) < len(tokens) / 3


def test_handles_edge_cases_and_duplicates_at_length_threshold(spark):
    words = split(generate_text(1, 40))
    rows = [
        (1, " ".join(words)),
        (2, "< " + "\n\t".join(words[:13]) + " >"),
        (3, "< " + " ".join(words[20:32]) + " >"),
        (4, " ".join(words).upper()),
        (5, generate_text(5, 20) + " " + generate_text(5, 20)),
        (6, "la " * 13),
        (7, "la " * 500),
        *((doc_id, generate_text(8, 7)) for doc_id in range(8, 14)),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, 13)


def test_deduplicates_skewed_passage_across_tasks(spark, many_partitions):
    words = split(generate_text(0, 30))
    excerpts = [" ".join(words[i % 5 : 10 + i % 21]) for i in range(400)]
    rows = [
        (i // 2, f"{generate_text(i % 31, 6)} {excerpt} {generate_text(i % 29, 6)}")
        for i, excerpt in enumerate(excerpts)
    ]
    assert_matches_reference(
        spark, [*rows, *[(-1, generate_text(1, 15))] * 300], 13, group_size=10
    )


@pytest.mark.parametrize("window", [1, 10])
def test_matches_reference_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(40)]
    assert_matches_reference(spark, rows, window, group_size=20)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 13)


def test_repeated_words_job_matches_sql(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = jobs.repeated_words(spark, data_dir)
    assert_same_rows(result_df, create_corpus_views(data_dir), jobs_sql.REPEATED_WORDS)
