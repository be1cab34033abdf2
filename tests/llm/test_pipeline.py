import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelwright.llm.tokenization import resolve_tokenizer_path
from panelwright.sources.scratch import ScratchDirectory
from tests.llm.corpus import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
    split,
)
from tests.support import bag, table

COLUMNS = "lang string, source string, n_chars long"
LEAKED_TEXT = generate_text(500, 12)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, "item_id long, text string", (1, LEAKED_TEXT))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_rows = [
        (i, generate_text(i, 900), "xa", f"s{i % 3}", None) for i in range(12)
    ]
    dirty_rows = [
        (20, generate_text(0, 900)),
        (21, generate_text(1, 900) + " more"),
        (22, f"{generate_text(22, 50)} {LEAKED_TEXT}"),
    ]
    rows = [
        *clean_rows,
        *(
            (*row, None, None, None)
            for row in (*dirty_rows, (23, "1 2"), *make_edge_case_rows())
        ),
    ]
    stage_dfs = [documents(spark, rows, COLUMNS)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            ScratchDirectory(spark, name).save(stage(spark, stage_dfs[-1], folder))
        )
    filtered, deduplicated, decontaminated, mixed = (
        collect_retained_rows(df, stage_dfs[0]) for df in stage_dfs[1:-1]
    )

    def count_dropped_ids(before, after):
        return Counter(row[0] for row in (bag(before) - bag(after)).elements())

    assert count_dropped_ids(rows, filtered) == Counter([23, 901, 902, 903, None])
    assert count_dropped_ids(filtered, deduplicated) == Counter([20, 21, 907, None])
    assert count_dropped_ids(deduplicated, decontaminated) == Counter([22])
    n_words = [
        sum(len(split(row[1])) for row in stage_rows)
        for stage_rows in (decontaminated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=2)
    assert all(row[4] == len(row[1]) for row in mixed)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    tokenized = [
        (row[0], [*tokenizer.encode(row[1], add_special_tokens=False).ids, 1])
        for row in mixed
    ]
    expected = [
        (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in tokenized
    ]
    assert bag(stage_dfs[-1].drop("start")) == bag(expected)


def test_empty_corpus_passes_through_all_stages(spark, folder):
    documents(spark, [], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
