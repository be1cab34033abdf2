"""Run pipeline stages in order, so that an interrupted run can resume after its last completed stage.

Each stage attempt writes to a new directory, ``<output>/<stage>/<attempt>``, which holds the
stage's ``result`` and any additional ``files``. Nothing is overwritten or deleted. An attempt is
complete only once it has a marker file identifying the input directory and the stages up to it.
"""

from __future__ import annotations

import hashlib
import inspect
import logging
from collections.abc import Callable, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm.documents import read_corpus_table
from panelwright.runtime import unique_run_path
from panelwright.sources.files import to_absolute_uri, exists, touch, resolve_path
from panelwright.sources.scratch import save_step

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to the documents in ``data_dir``, saving each result as the next input.

    Stages already completed in ``output_dir`` are skipped, so use a new directory when the input
    tables or a stage's settings have changed. The default is a new directory in shared storage.
    """
    output_dir = output_dir or unique_run_path(spark, "corpus")
    stage_names = [name for name, _ in stages]
    source_uri = to_absolute_uri(spark, data_dir)
    markers = [
        _completion_marker_name(source_uri, stage_names[: i + 1])
        for i in range(len(stage_names))
    ]

    n_completed = 0
    docs = read_corpus_table(spark, data_dir)
    for i, (name, marker) in enumerate(zip(stage_names, markers, strict=True), 1):
        for attempt_dir in _list_attempt_dirs(spark, resolve_path(output_dir, name)):
            if exists(spark, resolve_path(attempt_dir, marker)):
                log.info("%s is finished already in %s", name, attempt_dir)
                n_completed = i
                docs = spark.read.parquet(resolve_path(attempt_dir, "result"))

    for (name, stage), marker in zip(
        stages[n_completed:], markers[n_completed:], strict=True
    ):
        stage_dir = resolve_path(output_dir, name)
        attempt_dir = resolve_path(
            stage_dir, str(len(_list_attempt_dirs(spark, stage_dir)))
        )
        log.info("running %s into %s", name, attempt_dir)
        docs = run_saved(stage, attempt_dir, spark, docs, data_dir)
        touch(spark, resolve_path(attempt_dir, marker))
    return docs


def run_saved(
    step: Callable[..., DataFrame], step_dir: str, *args: object
) -> DataFrame:
    """Run a job or stage and save its ``result`` in ``step_dir``, with any ``files`` it writes."""
    writes_files = "output_dir" in inspect.signature(step).parameters
    kwargs = {"output_dir": resolve_path(step_dir, "files")} if writes_files else {}
    return save_step(step(*args, **kwargs), resolve_path(step_dir, "result"))


def _list_attempt_dirs(spark: SparkSession, stage_dir: str) -> list[str]:
    attempt_dirs = (resolve_path(stage_dir, str(attempt)) for attempt in count())
    return list(takewhile(lambda path: exists(spark, path), attempt_dirs))


def _completion_marker_name(source_uri: str, stage_names: Sequence[str]) -> str:
    return (
        "_FINISHED-"
        + hashlib.sha256("\n".join([source_uri, *stage_names]).encode()).hexdigest()[
            :16
        ]
    )
