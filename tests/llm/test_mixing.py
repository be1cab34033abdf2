from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from panelwright.llm.mixing import MixSettings, assign_cyclic_weights, draw_mix
from panelwright.llm.permutation import permute_index
from panelwright.runtime import settings
from panelwright.sources.scratch import ScratchDirectory
from tests.llm.corpus import documents, collect_retained_rows, split
from tests.support import assert_close, bag, table

SETTINGS = MixSettings(block_words=16, blocks_per_shard=50)


def make_numbered_words(prefix, n_words):
    return "  ".join(f"{prefix}.{i}" for i in range(n_words))


ROWS = [
    *((i, make_numbered_words(i, 1 + i % 19), "a") for i in range(190)),
    *((i, make_numbered_words(i, 30), "é") for i in range(200, 300)),
    *[(300, make_numbered_words(300, 50), "B")] * 2,
    (300, make_numbered_words("long", 4990), None),
    (None, make_numbered_words("anonymous", 10), None),
    (301, None, "a"),
    (302, " \n", "b"),
]
SIZES = {"B": 100, "a": 1900, "b": 0, "é": 3000, None: 5000}
# With a 15,000-word budget, every source except the last is capped at twice its size.
TARGETS = {"B": 200, "a": 3800, "b": 0, "é": 6000, None: 5000}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, "source string")


@pytest.fixture(scope="module")
def weights(spark):
    return table(
        spark, "source string, weight double", ("B", 9), ("a", 2), ("é", 1), (None, 4)
    )


@pytest.fixture(scope="module")
def mix(docs, weights):
    return draw_mix(docs, weights, MixSettings(1.0, 2, 16, 50))


def test_redistributes_excess_from_capped_sources(docs):
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    rows = draw_mix(docs, weights, SETTINGS).words_taken().collect()
    assert bag((r.doc_id, r.size) for r in rows) == bag(
        (i, len(split(t))) for i, t, _ in ROWS
    )
    assert {r.source: r.source_size for r in rows} == SIZES
    assert_close([r.target for r in rows], [TARGETS[r.source] for r in rows])
    assert all(r.taken == r.size * (1 if r.source is None else 2) for r in rows)


def test_sources_meet_targets_without_repeats_within_an_epoch(mix, docs):
    blocks = mix.token_blocks(docs).collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    sampled_by_source = Counter()
    for row in mix.words_taken().collect():
        assert row.taken <= 2 * row.size
        sampled_by_source[row.source] += row.taken
    assert sampled_by_source == Counter({"B": 200, "a": 2800, "é": 1400, None: 5600})
    assert sampled_by_source == Counter(
        block.source for block in blocks for _ in block.words
    )
    frequencies = {
        s: {word_counts[w] for _, t, source in ROWS if source == s for w in split(t)}
        for s in SIZES
    }
    assert frequencies == {"B": {4}, "a": {1, 2}, "b": set(), "é": {0, 1}, None: {1, 2}}

    assert sorted(block.slot for block in blocks) == list(range(len(blocks)))
    assert all(block.shard == block.slot // 50 for block in blocks)
    assert sum(len(block.words) != 16 for block in blocks) <= 2 * 4
    shard_counts = Counter(block.shard for block in blocks if block.source is None)
    assert all(15 <= shard_counts[shard] <= 41 for shard in range(len(blocks) // 50))


def test_mixed_documents_contain_same_words_as_token_blocks(mix, docs):
    mixed_rows = collect_retained_rows(mix.mixed_documents(docs), docs)
    block_words = bag(mix.token_blocks(docs).select(explode("words")))
    assert (
        bag((word,) for _, text, _ in mixed_rows for word in split(text)) == block_words
    )
    assert set(ROWS[:190]) <= set(mixed_rows)


def test_mix_is_independent_of_row_order(spark, mix, weights):
    reordered_df = documents(spark, ROWS[::-1], "source string").repartition(3)
    reordered_mix = draw_mix(reordered_df, weights, MixSettings(1.0, 2, 16, 50))
    assert bag(reordered_mix.words_taken()) == bag(mix.words_taken())
    assert bag(reordered_mix.blocks.drop("segments")) == bag(
        mix.blocks.drop("segments")
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark, many_partitions):
    docs = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 3 = 0, null, id) as doc_id", "'word' as text", "'a' as source"
    )
    weights = table(spark, "source string, weight double", ("a", 1))
    mix = draw_mix(docs, weights, MixSettings(scale=1.0, block_words=16))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_pdf = (
            mix.mixed_documents(docs)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(result_pdf) == 9000 and result_pdf.doc_id.count() == 6000
    assert result_pdf.task.value_counts().max() < 2500


def test_distinguishes_rows_differing_only_in_null_position(spark):
    rows = [(1, None, "word"), (1, "word", None), (2, "word", None), (2, None, "word")]
    docs = documents(spark, rows, "source string")
    mixed_df = draw_mix(
        docs, assign_cyclic_weights(docs, (1,)), MixSettings(scale=1.0)
    ).mixed_documents(docs)
    assert bag(collect_retained_rows(mixed_df, docs)) == bag(rows[1:3])


def test_neither_slots_nor_blocks_are_broadcast(docs, weights, monkeypatch, capsys):
    original_save = ScratchDirectory.save

    def explain_and_save(scratch, df):
        if "slot" in df.columns:
            df.explain()
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchDirectory, "save", explain_and_save)
    draw_mix(docs, weights, SETTINGS)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_permute_index_is_bijective_for_any_size(spark):
    sizes_df = table(spark, "size long", (1,), (2,), (7,), (1000,))
    indexes_df = sizes_df.selectExpr("size", "explode(sequence(0, size - 1)) as index")
    permuted_cols = (
        permute_index(col("index"), col("size"), lit(key)) for key in (1, 2)
    )
    rows = indexes_df.select("*", *permuted_cols).collect()
    assert bag((r[0], r[2]) for r in rows) == bag(r[:2] for r in rows)
    assert sum(len(set(r[1:])) < 3 for r in rows) < 30


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "source string")
    assert draw_mix(docs, assign_cyclic_weights(docs, (1,))).words_taken().isEmpty()
