"""Pipeline stages that turn a raw corpus into token files.

Each stage takes a Spark session, the documents from the previous stage, and the input table
directory. See each operator for how it handles nulls, ties, duplicate rows and extra columns.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm.decontamination import drop_contaminated
from panelwright.llm.documents import read_corpus_table
from panelwright.llm.jobs import SOURCE_WEIGHTS, export_token_ids
from panelwright.llm.language_id import fit_language_model, filter_by_language
from panelwright.llm.mixing import assign_cyclic_weights, draw_mix
from panelwright.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that have no letters or in which no language accounts for half the words."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source has its target share of words."""
    return draw_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).mixed_documents(
        docs
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to shared storage, and return a listing of their contents."""
    return export_token_ids(docs, output_dir)
