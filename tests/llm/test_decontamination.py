import re
from collections import Counter

import pytest

from panelwright.llm import decontamination, jobs, jobs_sql
from panelwright.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from panelwright.operators.lookup import salted_join
from tests.llm.corpus import (
    create_corpus_views,
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, bag, get_data_dir, table

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "Zero, " + QUESTION),
    (3, "Été chaud?"),
    (4, "?!"),
    (5, None),
    (6, generate_text(910, 50)),
    (None, generate_text(907, 12)),
]
ROWS = [
    (1, f'So: "{QUESTION.upper().replace(" ", "_")}", they said.'),
    (2, QUESTION.replace("five", "5")),
    (3, "Un Été   CHAUD, puis un été chaud."),
    (4, "two three four five six seven eight nine ten"),
    *make_edge_case_rows(),
]


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items=BENCHMARK_ITEMS):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 10)
        ngrams = {item_words[i : i + n] for i in range(len(item_words) - n + 1)} - {()}
        for start in (i for i in range(len(words)) if words[i : i + n] in ngrams):
            hit_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(matched_ids - {None}))


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", *items)


def assert_matches_reference(spark, rows, items, max_broadcast_bytes=2**20):
    docs = documents(spark, rows)
    result_df = find_contamination(
        docs, make_benchmark_df(spark, items), 10, max_broadcast_bytes
    )
    actual = [
        (r[0], r[1], tuple(r.hit_words), tuple(r.item_ids)) for r in result_df.collect()
    ]
    assert Counter(actual) == Counter(
        (i, *brute_force_contamination(text, items)) for i, text in rows
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_contamination_matches_brute_force(spark, max_broadcast_bytes):
    assert_matches_reference(spark, ROWS, BENCHMARK_ITEMS, max_broadcast_bytes)


def test_finds_items_of_any_length_at_end_of_text(spark):
    items = [(n, generate_text(n, n, "wxyz")) for n in range(1, 13)]
    rows = [(n, f"{generate_text(n, 5)} {item}") for n, item in items]
    rows += [(-n, item.rpartition(" ")[0]) for n, item in items]
    assert_matches_reference(spark, rows, items)


def test_prefilters_ngrams_when_benchmark_exceeds_broadcast_limit(spark, monkeypatch):
    shuffled_counts = []

    def salted_join_spy(ngrams_df, *args):
        shuffled_counts.append(ngrams_df.count())
        return salted_join(ngrams_df, *args)

    monkeypatch.setattr(decontamination, "salted_join", salted_join_spy)
    items = [(i, generate_text(i, 109)) for i in range(10)]
    assert_matches_reference(
        spark,
        [(1, generate_text(99, 20_000)), (2, generate_text(3, 109))],
        items,
        2**14,
    )
    assert len(shuffled_counts) == 1 and 100 <= shuffled_counts[0] < 500


def test_drops_contaminated_documents(spark):
    docs = documents(spark, ROWS)
    clean_rows = [row for row in ROWS if row[0] not in (1, 3, 907, -909, 910)]
    assert bag(
        collect_retained_rows(drop_contaminated(docs, make_benchmark_df(spark)), docs)
    ) == bag(clean_rows)


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    texts = [
        ROWS[0][1],
        "  Un Été   CHAUD, puis un été chaud.",
        QUESTION,
        "Clean. ",
        None,
    ]
    docs = documents(
        spark, [(i, text, 0) for i, text in enumerate(texts)], "n_chars long"
    )
    assert sorted(
        collect_retained_rows(
            remove_contaminated_spans(docs, make_benchmark_df(spark)), docs
        )
    ) == [
        (0, 'So: "they said.', 15),
        (1, "  Un puis un été chaud.", 23),
        (2, "", 0),
        (3, "Clean. ", 7),
        (4, None, None),
    ]


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark, []), make_benchmark_df(spark)).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert list(result_df.first()) == [1, 12, [], []]


def test_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = jobs.contamination(spark, data_dir)
    assert_same_rows(result_df, create_corpus_views(data_dir), jobs_sql.CONTAMINATION)
