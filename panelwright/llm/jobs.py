"""Jobs that run each operator on the tables in a data directory with production settings.

Results are audit tables with one row per document. Text and token id outputs are reported as
digests, so two runs can be compared without transferring the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from panelwright.llm.bm25 import build_index, search
from panelwright.llm.decontamination import find_contamination
from panelwright.llm.documents import read_corpus_table
from panelwright.llm.language_id import fit_language_model, identify_languages
from panelwright.llm.mixing import assign_cyclic_weights, draw_mix
from panelwright.llm.simhash import near_duplicate_groups
from panelwright.llm.substring_dedup import remove_repeated_words
from panelwright.llm.suffix_dedup import remove_repeated_bytes
from panelwright.llm.token_counts import count_tokens_by_section
from panelwright.llm.token_files import read_documents, write_token_files
from panelwright.llm.tokenization import resolve_tokenizer_path
from panelwright.runtime import unique_run_path

SOURCE_WEIGHTS = (5, 2, 1)
ID_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
END_ID = 1
QUERY_SAMPLING_MODULUS = 100


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by dropping all repeats of 200 bytes or more."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by dropping 13-grams seen in earlier documents."""
    return remove_repeated_words(read_corpus_table(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of the matched benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using every 100th document as a query."""
    docs = read_corpus_table(spark, data_dir)
    queries = docs.where(col("doc_id") % QUERY_SAMPLING_MODULUS == 0)
    return search(
        build_index(docs), queries.selectExpr("doc_id as query_id", "text"), k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix sized at 150% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    return draw_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).words_taken()


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    n_spans = size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return a per-document summary of their contents."""
    return export_token_ids(read_corpus_table(spark, data_dir), output_dir)


def export_token_ids(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into a new directory and read back each one's start, length and checksum."""
    token_dir = output_dir or unique_run_path(docs.sparkSession, "token-files")
    write_token_files(docs, token_dir, resolve_tokenizer_path(ID_TOKENIZER), END_ID)
    tokenized_docs = read_documents(docs.sparkSession, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each line of each document."""
    docs = read_corpus_table(spark, data_dir)
    return count_tokens_by_section(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER), rule="majority"
    )


def _total_span_length() -> Column:
    return aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s["stop"] - s["start"]
    )
