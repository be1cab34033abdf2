"""Compare each job's audit columns with a reference implementation on a full stored corpus."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from panelwright.llm import jobs
from panelwright.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import split
from tests.llm.test_simhash import brute_force_clusters, reference_simhash
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup
from tests.support import assert_close, bag, get_data_dir


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def corpus(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def texts(corpus):
    return [(doc["doc_id"], doc["text"] or "") for doc in corpus]


def test_repeated_bytes(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_suffix_dedup(texts, 200)
    ]
    assert any(row[2] for row in expected)
    assert bag(jobs.repeated_bytes(spark, folder)) == bag(expected)


def test_near_duplicates(spark, folder, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    roots = brute_force_clusters(fingerprints.values())
    min_id_by_root = {
        roots[fp]: doc_id for doc_id, fp in reversed(fingerprints.items())
    }
    expected = [
        (i, f"{fp % 2**64:016x}", min_id_by_root[roots[fp]])
        for i, fp in fingerprints.items()
    ]
    assert len(min_id_by_root) < len(roots) < len(fingerprints)
    assert bag(jobs.near_duplicates(spark, folder)) == bag(expected)


def compute_expected_allocation(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_source_mix(spark, folder, corpus):
    word_counts = {}
    source_sizes = Counter()
    sampled_by_source = Counter()
    for doc in corpus:
        word_counts[doc["doc_id"]] = len(split(doc["text"]))
        source_sizes[doc["source"]] += word_counts[doc["doc_id"]]
    targets = compute_expected_allocation(source_sizes)
    rows = jobs.source_mix(spark, folder).collect()
    expected = [
        (doc["doc_id"], word_counts[doc["doc_id"]], source_sizes[doc["source"]])
        for doc in corpus
    ]
    assert bag(row[:3] for row in rows) == bag(expected)
    assert_close([row.target for row in rows], [targets[row.source] for row in rows])
    for row in rows:
        assert row.taken <= 2 * row.size
        sampled_by_source[row.source] += row.taken
    assert all(
        abs(sampled_by_source[name] - target) < 1 for name, target in targets.items()
    )


def test_token_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    offset = 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert bag(jobs.token_ids(spark, folder)) == bag(expected)


def test_tokens_by_line(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = [
        (i, len(tokenizer.encode(text, add_special_tokens=False))) for i, text in texts
    ]
    totals_df = jobs.tokens_by_line(spark, folder).groupBy("doc_id").sum("n_tokens")
    assert bag(totals_df) == bag(expected)
