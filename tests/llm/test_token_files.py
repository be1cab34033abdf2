from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from panelwright.llm import huffman
from panelwright.llm.huffman import HuffmanCode, code_lengths
from panelwright.llm.token_files import (
    read_documents,
    read_token_range,
    write_token_files,
)
from panelwright.llm.tokenization import IdEncoder, resolve_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def tokenizer(request):
    path = resolve_tokenizer_path(request.param)
    reference_tokenizer = Tokenizer.from_file(path)
    return path, reference_tokenizer, IdEncoder(reference_tokenizer.to_str().encode())


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, max_examples=40)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([2, 1, 0, 3, 3])).encode(
        np.array([1, 0, 3, 4]), 2
    )
    assert bits == bytes([0b0_10_110_11, 0b1_0000000]) and list(checkpoints) == [0, 3]


@pytest.mark.parametrize("n_ids, max_bits", [(1, 1), (2, 1), (40, 6), (40, 25)])
def test_blocks_decode_independently(monkeypatch, n_ids, max_bits):
    monkeypatch.setattr(huffman, "_BLOCKS_AT_ONCE", 5)
    code = HuffmanCode(code_lengths(2 ** np.arange(n_ids), max_bits))
    ids = np.random.default_rng(0).integers(n_ids, size=1000)
    bits, checkpoints = code.encode(ids, 7)
    assert np.array_equal(code.decode(bits, checkpoints, 7)[:1000], ids)
    assert np.array_equal(code.decode(bits, checkpoints[[100]], 7), ids[700:707])


@given(
    st.lists(st.sampled_from([*"aZΣİ|'s1.é́ \x1c \n\x0b", "<|endoftext|>"]) | st.text())
)
@settings(deadline=None)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, parts):
    _, reference_tokenizer, encoder = tokenizer
    texts = ["".join(parts), *parts]
    ids = [
        np.frombuffer(row, encoder.dtype)
        for row in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert list(map(list, ids)) == [
        reference_tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_token_files_round_trip(spark, tmp_path, many_partitions, tokenizer):
    tokenizer_path, reference_tokenizer, _ = tokenizer
    rows = [
        *((i * 37 % 101, generate_text(i, i)) for i in range(101)),
        *make_edge_case_rows(),
    ]
    output_dir = str(tmp_path)
    write_token_files(
        documents(spark, rows),
        output_dir,
        tokenizer_path,
        1,
        block_tokens=32,
        frame_tokens=500,
    )

    loaded_rows = read_documents(spark, output_dir).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in loaded_rows]
    expected = [
        (i, [*reference_tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for i, t in rows
    ]
    doc_ids = [row.doc_id for row in loaded_rows]
    assert sorted(zip(doc_ids, token_ids, strict=True), key=str) == sorted(
        expected, key=str
    )
    assert doc_ids == [*sorted(doc_ids[:-3]), None, None, None]
    assert [row.n_tokens for row in loaded_rows] == list(map(len, token_ids))
    assert [row.start for row in loaded_rows] == np.cumsum([0, *map(len, token_ids)])[
        :-1
    ].tolist()

    all_tokens = [token for doc_tokens in token_ids for token in doc_tokens]
    range_df = read_token_range(
        spark, output_dir, len(all_tokens) - 45_001, len(all_tokens) - 7
    ).orderBy("start")
    assert [token for row in range_df.collect() for token in row.ids] == all_tokens[
        -45_001:-7
    ]


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), 1
    write_token_files(*args)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(*args)
