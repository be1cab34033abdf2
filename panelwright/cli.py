"""Command-line interface. See ``python -m panelwright --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwright.config import (
    DEFAULT_ANALYSIS,
    AnalysisConfig,
    BuildConfig,
    load_config,
)
from panelwright.errors import ConfigError, PanelError
from panelwright.jobs import JOBS
from panelwright.plans.analysis import run_analysis
from panelwright.plans.build import FINAL_DATASET, run_build
from panelwright.session import start_session
from panelwright.sources.outputs import OutputWriter
from panelwright.sources.tables import read_path, read_table
from panelwright.streaming import jobs as streams
from panelwright.streaming.feeds import StreamOutputConfig, read_landing_stream

log = logging.getLogger(__name__)

# Maps each streaming job name to its function and source table.
STREAMS = {
    "tightening_panel": (streams.tightening_panel, "policy_tightening"),
    "scoped_policy_actions": (streams.scoped_policy_actions, "policy_tightening"),
    "commercial_price_panel": (
        streams.commercial_price_panel,
        "commercial_property_price",
    ),
    "exchange_rate_panel": (streams.exchange_rate_panel, "effective_exchange_rate"),
    "latest_downloads": (streams.latest_downloads, "source_downloads"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a ``PanelError``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelwright").setLevel(arguments.log_level)
    try:
        arguments.command(arguments)
    except PanelError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelwright")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    build_parser = add_command("build", _build)
    build_parser.add_argument("config", help="TOML file with a [build] section")
    build_parser.add_argument(
        "--analyze", action="store_true", help="go on to analyze the dataset"
    )

    analyze_parser = add_command("analyze", _analyze)
    analyze_parser.add_argument(
        "dataset", help="a final dataset or analysis panel, as CSV or Parquet"
    )
    analyze_parser.add_argument(
        "--output", required=True, help="folder for the results"
    )
    analyze_parser.add_argument("--config", help="TOML file with an [analysis] section")

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the job's tables and its result"
    )
    run_parser.add_argument("--config", help="TOML file with an [analysis] section")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the result and the progress"
    )
    stream_parser.add_argument(
        "--data", help="folder with country_scope, for scoped_policy_actions"
    )
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, as in '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session("panelwright")


def _load_configs(
    arguments: argparse.Namespace,
) -> tuple[BuildConfig | None, AnalysisConfig]:
    return (
        load_config(arguments.config) if arguments.config else (None, DEFAULT_ANALYSIS)
    )


def _build(arguments: argparse.Namespace) -> None:
    """Build the final dataset from the policy sheets and the raw sources."""
    build_config, analysis_config = _load_configs(arguments)
    if build_config is None:
        raise ConfigError(f"{arguments.config} has no [build] section")
    result = run_build(_get_spark_session(), build_config)
    result.release()
    print(f"The final dataset is in {result.outputs.path('final_dataset')}")
    if arguments.analyze:
        _print_analysis_report(
            result.handed_over, analysis_config, result.outputs.within("analysis")
        )


def _analyze(arguments: argparse.Namespace) -> None:
    """Fit the three models to a dataset and save their results and figure tables."""
    dataset = read_path(_get_spark_session(), arguments.dataset, FINAL_DATASET)
    _print_analysis_report(
        dataset, _load_configs(arguments)[1], OutputWriter(arguments.output)
    )


def _print_analysis_report(
    dataset: DataFrame, config: AnalysisConfig, writer: OutputWriter
) -> None:
    result = run_analysis(dataset, config, writer)
    result.tables["fit_statistics"].orderBy("model").show(truncate=False)
    result.indicator_coefficients().orderBy("model", "term").select(
        "model", "term", "coef", "std_error", "p_value", "stars", "marginal_effect"
    ).show(3 * len(result.indicators), truncate=False)
    print(
        f"Coefficients are per standard deviation. All results are in {writer.folder}"
    )


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs that `run` can start."""
    for name, job in JOBS.items():
        print(f"{name:34} {job.__doc__.splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a single job and show the first rows of its result."""
    job = JOBS[arguments.job]
    options = {"output_dir": arguments.output, "config": _load_configs(arguments)[1]}
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result = job(_get_spark_session(), arguments.data, **kwargs)
    if arguments.output:
        result = OutputWriter(arguments.output).parquet(
            f"results/{arguments.job}", result
        )
    result.show()


def _run_stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job that updates its output from the files in a landing directory."""
    spark, (job, table) = _get_spark_session(), STREAMS[arguments.job]
    static_dfs = []
    if job is streams.scoped_policy_actions:
        if not arguments.data:
            raise ConfigError(f"{arguments.job} needs --data to find country_scope")
        static_dfs.append(read_table(spark, arguments.data, "country_scope"))
    stream_df = read_landing_stream(
        spark, arguments.landing, table, arguments.files_per_batch
    )
    job(
        stream_df,
        StreamOutputConfig(OutputWriter(arguments.output), arguments.interval),
        *static_dfs,
    ).finish().show()
