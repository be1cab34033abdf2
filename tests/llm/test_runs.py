import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from panelwright.llm import cli
from panelwright.llm.runs import run_stages
from panelwright.llm.token_files import read_documents
from tests.support import bag, table


def write_corpus(spark, data_dir, *texts):
    docs = table(spark, "doc_id long, text string", *enumerate(texts))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def make_append_stage(suffix, calls):
    def append_suffix(spark, docs, data_dir):
        calls.append(suffix)
        return docs.withColumn("text", concat("text", lit(suffix)))

    return suffix, append_suffix


def failing(spark, docs, data_dir):
    return docs.withColumn("text", raise_error("stopped").cast("string"))


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path / "in", "x")
    output_dir = tmp_path / "out"
    calls = []
    stage_a, stage_b, stage_c = (make_append_stage(suffix, calls) for suffix in "abc")
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(spark, data_dir, [stage_a, ("b", failing), stage_c], str(output_dir))
    for _ in range(2):
        assert bag(
            run_stages(spark, data_dir, [stage_a, stage_b, stage_c], str(output_dir))
        ) == bag([(0, "xabc")])
    assert calls == ["a", "b", "c"]
    assert sorted(attempt.name for attempt in (output_dir / "b").iterdir()) == [
        "0",
        "1",
    ]


def test_results_are_not_reused_when_input_or_stage_order_changes(spark, tmp_path):
    first_dir, second_dir = (
        write_corpus(spark, tmp_path / text, text) for text in "xy"
    )
    output_dir, (stage_a, stage_b) = str(tmp_path / "out"), (
        make_append_stage(suffix, []) for suffix in "ab"
    )
    assert (
        run_stages(spark, first_dir, [stage_a, stage_b], output_dir).first().text
        == "xab"
    )
    assert (
        run_stages(spark, second_dir, [stage_a, stage_b], output_dir).first().text
        == "yab"
    )
    assert (
        run_stages(spark, first_dir, [stage_b, stage_a], output_dir).first().text
        == "xba"
    )


def test_job_writes_result_and_token_files_to_output_dir(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path / "in", "two words", None)
    output_dir = tmp_path / "out"
    cli.main(["token_ids", "--data", data_dir, "--output", str(output_dir)])
    expected = bag([(0, 0, 3), (1, 3, 1)])
    assert (
        bag(spark.read.parquet(str(output_dir / "result")).drop("ids_crc32"))
        == expected
    )
    assert bag(read_documents(spark, str(output_dir / "files")).drop("ids")) == expected


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)
