"""The command line of the corpus jobs: ``python -m panelwright.llm --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm import jobs
from panelwright.llm.runs import run_saved
from panelwright.session import start_session

JOBS = (
    jobs.languages,
    jobs.near_duplicates,
    jobs.repeated_bytes,
    jobs.repeated_words,
    jobs.contamination,
    jobs.similar_documents,
    jobs.source_mix,
    jobs.tokens_by_line,
    jobs.token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, save its result and show the first rows."""
    parser = argparse.ArgumentParser(prog="panelwright.llm")
    commands = parser.add_subparsers(required=True)
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        _with_folders(command, "a new folder for the result").set_defaults(job=job)
    arguments = parser.parse_args(argv)
    run_saved(arguments.job, arguments.output, _session(), arguments.data).show()


def pipeline_main(
    run: Callable[[SparkSession, str, str], DataFrame],
    argv: Sequence[str] | None = None,
) -> None:
    """The command line of a script whose ``run`` chains stages."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    arguments = _with_folders(
        parser, "a new folder, or that of a stopped run"
    ).parse_args(argv)
    run(_session(), arguments.data, arguments.output).show()


def _with_folders(
    parser: argparse.ArgumentParser, output_help: str
) -> argparse.ArgumentParser:
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument("--output", required=True, help=output_help)
    return parser


def _session() -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelwright").setLevel(logging.INFO)
    return SparkSession.getActiveSession() or start_session("panelwright-corpus")
