"""Word-level language identification, which also detects mixed-language documents."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from panelwright.llm.arrays import segment_ids, run_bounds
from panelwright.llm.batches import build_struct_lists, split_batches
from panelwright.llm.crf import WordTagger, fit_tagger
from panelwright.llm.documents import doc_id, valid_text
from panelwright.llm.words import LETTERS, Words
from panelwright.runtime import (
    collect_bounded,
    create_small_dataframe,
    repartition_small_scan,
)

UNDETERMINED = "und"
MAX_EXCERPTS = 20_000
EXCERPT_CHARS = 160
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"
_SPANS_TYPE = "array<struct<start: long, stop: long, lang: string>>"
_PREDICTION_SCHEMA = f"lang_pred string, score double, spans {_SPANS_TYPE}"
_MAX_BATCH_CELLS = 24 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their fitted tagger; empty and ``None`` if there was no labelled text."""

    languages: tuple[str, ...]
    tagger: WordTagger | None


def fit_language_model(
    docs: DataFrame, max_excerpts: int = MAX_EXCERPTS
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses at most ``max_excerpts`` excerpts of ``EXCERPT_CHARS`` characters, split evenly
    across languages. Excerpts are sampled from any position in the text by text hash, so the model
    doesn't depend on ids, duplicates or row order.
    """
    has_letter = col("text").rlike(_LETTER_PATTERN)
    labelled_docs = docs.select("lang", valid_text()).where(
        isnotnull("lang") & has_letter
    )
    excerpts = _sample_excerpts(labelled_docs, max_excerpts).where(has_letter).toArrow()
    excerpts = excerpts.sort_by(
        [("lang", "ascending"), ("text", "ascending")]
    ).combine_chunks()
    words = Words.lower_case(excerpts["text"].combine_chunks(), LETTERS)
    if not len(words.starts):
        return LanguageModel((), None)
    labels = pc.dictionary_encode(
        excerpts["lang"].combine_chunks().filter(words.counts > 0)
    )
    languages = tuple(labels.dictionary.to_pylist())
    lengths = words.counts[words.counts > 0]
    tagger = fit_tagger(
        words.strings(), lengths, labels.indices.to_numpy(), len(languages)
    )
    return LanguageModel(languages, tagger)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and ``spans``, using only its full text.

    The prediction is the language with the largest expected share of words, with ties broken by
    name, and the score is that share. Spans are zero-indexed runs of words with the same most
    likely language. Text that is null or has no letters gets ``und``, a score of 0 and no spans,
    as does all text if the model has no languages.
    """
    texts = repartition_small_scan(docs.select(doc_id(), "text"))
    return texts.select("doc_id", _prediction_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) that score at least ``min_score``.

    Rows predicted as ``und`` are dropped. If the model has no languages, all rows are kept.
    """
    if model.tagger is None:
        return docs
    allowed_langs = list(model.languages if languages is None else languages)
    scored_docs = repartition_small_scan(docs).select(
        struct("*").alias("row"), _prediction_column(model).alias("verdict")
    )
    is_match = col("verdict.lang_pred").isin(allowed_langs) & (
        col("verdict.score") >= min_score
    )
    return scored_docs.where(is_match).select("row.*")


def _sample_excerpts(labelled_docs: DataFrame, max_excerpts: int) -> DataFrame:
    text_hash = xxhash64("text")
    counts_by_lang = labelled_docs.groupBy("lang").agg(approx_count_distinct(text_hash))
    n_texts = dict(collect_bounded(counts_by_lang, max_excerpts, "languages"))
    quota = max_excerpts // max(len(n_texts), 1)
    rates = [(lang, 2 * quota / n, -(-quota // n)) for lang, n in n_texts.items()]
    rates = create_small_dataframe(
        labelled_docs.sparkSession, rates, "lang string, rate double, per_text int"
    )

    # Take evenly spaced excerpts from a random start, at most enough to cover the text once.
    n_chunks = ceil(length("text") / EXCERPT_CHARS)
    n_samples = least("per_text", n_chunks)
    start_chunk = pmod(xxhash64(text_hash), n_chunks)

    def extract_excerpt(index: Column) -> Column:
        chunk_index = pmod(start_chunk + floor(index * n_chunks / n_samples), n_chunks)
        return substring(
            "text", (chunk_index * EXCERPT_CHARS + 1).cast("int"), EXCERPT_CHARS
        )

    excerpts = transform(sequence(lit(1), n_samples), extract_excerpt)
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(text_hash, "text")
    )
    return (
        labelled_docs.join(broadcast(rates), "lang")
        .where(pmod(text_hash, lit(2**32)) < col("rate") * 2**32)
        .select("lang", explode(excerpts).alias("text"))
        .distinct()
        .withColumn("place", row_number)
        .where(col("place") <= quota)
        .drop("place")
    )


def _prediction_column(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], ["text"])
        max_bytes = _MAX_BATCH_CELLS // max(len(model.languages), 4)
        sub_batches = split_batches([batch], max_bytes=max_bytes)
        return pa.concat_arrays(
            list(map(partial(_predict_batch, model=model), sub_batches))
        )

    return arrow_udf(predict, _PREDICTION_SCHEMA)(valid_text())


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    und_index = len(model.languages)
    has_letter = pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
    texts = pc.if_else(pc.and_(has_letter, model.tagger is not None), batch["text"], "")
    words = Words.lower_case(texts, LETTERS)
    has_words = words.counts > 0
    row_ids = segment_ids(words.counts)

    doc_langs = np.full(len(batch), und_index)
    scores = np.zeros(len(batch))
    word_langs = row_ids
    if has_words.any():
        marginals = model.tagger.marginals(*words.vocabulary(), words.counts)
        shares = np.stack(
            [np.bincount(row_ids, p, len(batch))[has_words] for p in marginals.T],
            axis=1,
        )
        doc_langs[has_words], scores[has_words] = shares.argmax(axis=1), shares.max(
            axis=1
        ) / shares.sum(axis=1)
        word_langs = marginals.argmax(axis=1)

    bounds = run_bounds(row_ids, word_langs)
    doc_offsets = words.word_offsets[row_ids[bounds[:-1]]]
    spans = build_struct_lists(
        np.searchsorted(bounds[:-1], words.word_offsets),
        start=bounds[:-1] - doc_offsets,
        stop=bounds[1:] - doc_offsets,
        lang=labels.take(word_langs[bounds[:-1]]),
    )
    field_arrays = [labels.take(doc_langs), scores, spans]
    return pa.StructArray.from_arrays(field_arrays, ["lang_pred", "score", "spans"])
