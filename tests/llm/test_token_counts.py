import pytest
from tokenizers import Tokenizer

from panelwright.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens_by_section,
    with_field_sections,
)
from panelwright.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_close, bag, table

SECTIONS_SCHEMA = "sections array<struct<name: string, start: int, stop: int>>"


@pytest.fixture(scope="module")
def ranks():
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def token_spans():
    """Provide reference token offsets from a Hugging Face tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_matches_per_token_reference(spark, ranks, token_spans, rule):
    texts = [
        "Internationalization, naturally 日本語 😀 <|endoftext|>",
        generate_text(0, 50),
    ]
    sections_by_doc = [
        [("s", i, i + 3) for i in range(0, len(text), 3)] for text in texts
    ]
    docs_df = documents(
        spark, zip((0, 1), texts, sections_by_doc, strict=True), SECTIONS_SCHEMA
    )
    rows = count_tokens_by_section(docs_df, ranks, "sections", rule).collect()
    for doc_id, (text, sections) in enumerate(zip(texts, sections_by_doc, strict=True)):
        expected_counts = [0] * len(sections)
        expected_crossings = [0] * len(sections)
        for start, stop in token_spans(text):
            char_sections = [offset // 3 for offset in range(start, stop)]
            majority_section = max(char_sections, key=char_sections.count)
            target_sections = {
                "start": char_sections[:1],
                "majority": [majority_section],
                "proportional": char_sections,
            }[rule]
            for section_idx in target_sections:
                expected_counts[section_idx] += 1 / len(target_sections)
            for section_idx in set(char_sections):
                expected_crossings[section_idx] += char_sections[0] != char_sections[-1]
        doc_rows = sorted(row for row in rows if row.doc_id == doc_id)
        assert_close([row.n_tokens for row in doc_rows], expected_counts)
        assert [row.n_crossing for row in doc_rows] == expected_crossings


def test_per_line_counts_sum_to_document_totals_for_edge_cases(
    spark, ranks, token_spans
):
    rows = [*make_edge_case_rows(), (1, "One two\n\n\nthree\n")]
    counts = count_tokens_by_section(documents(spark, rows), ranks).collect()
    expected_totals = [(doc_id, len(token_spans(text))) for doc_id, text in rows]
    assert bag((r.doc_id, r.doc_tokens) for r in counts if r.section_no == 0) == bag(
        expected_totals
    )
    assert sum(r.n_tokens for r in counts) == sum(n for _, n in expected_totals)
    line_stats = [r[3:7] for r in counts if r.doc_id == 1]
    assert line_stats == [(0, 8, 3, 1), (8, 9, 0, 1), (9, 10, 1, 0), (10, 16, 2, 0)]


def test_handles_section_gaps_overlaps_and_invalid_bounds(spark, ranks):
    sections = [
        ("b", 5, 13),
        ("a", -4, 7),
        None,
        ("c", None, 3),
        ("d", 9, 9),
        ("e", 18, 99),
    ]
    docs_df = documents(
        spark,
        [(1, "one two three four five", sections), (2, "six", None)],
        SECTIONS_SCHEMA,
    )
    assert sorted(
        r[:6] for r in count_tokens_by_section(docs_df, ranks, "sections").collect()
    ) == [
        (1, 0, "a", 0, 7, 2),
        (1, 1, "b", 7, 13, 1),
        (1, 2, None, 13, 18, 1),
        (1, 3, "e", 18, 23, 1),
        (2, 0, None, 0, 3, 1),
    ]


def test_builds_sections_from_fields(spark, ranks):
    # Synthetic conversation data.
    schema = "doc_id long, system string, prompt string, answer string"
    conversation_df = table(spark, schema, (1, None, "How are you?", "Very well"))
    docs_df = with_field_sections(conversation_df, ["system", "prompt", "answer"], " ")
    counts_df = count_tokens_by_section(docs_df, ranks, "sections").select(
        "section", "n_tokens"
    )
    assert dict(counts_df.collect()) == {"prompt": 4, None: 0, "answer": 2}


def test_handles_very_long_runs_of_repeated_characters(spark, ranks):
    docs_df = documents(spark, [(1, "a" * 1_200_000), (2, " " * 1_200_000 + "x")])
    counts_df = count_tokens_by_section(docs_df, ranks).select("doc_id", "n_tokens")
    assert dict(counts_df.collect()) == {1: 300_000, 2: 1_200_000}


def test_empty_input_returns_no_rows(spark, ranks):
    assert count_tokens_by_section(documents(spark, []), ranks).isEmpty()
