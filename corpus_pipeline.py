"""Corpus pipeline that converts raw documents into token files for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm import cli, runs, stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.keep_one_of_near_duplicates),
    ("decontamination", stages.decontaminate),
    ("source_mix", stages.mix_sources),
    ("token_ids", stages.write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and list the contents of the token files."""
    return runs.run_stages(spark, sf_dir, STAGES, output_dir)


if __name__ == "__main__":
    cli.pipeline_main(run)
