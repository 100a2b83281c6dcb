"""Command-line interface with one subcommand per batch job, plus ``stream`` and ``versions``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelwise.models.registry import load_model
from reelwise.plans import (
    analysis,
    collaborative,
    diagnostics,
    distributions,
    exploration,
    ingest,
    maintenance,
    promotion,
    quality,
    report,
    selection,
    serving,
    sketches,
    splitting,
    training,
)
from reelwise.session import build_session
from reelwise.sources.folders import TableFolder
from reelwise.sources.tables import read_movies
from reelwise.sources.versions import VersionStore
from reelwise.streaming import feed, scoring
from reelwise.streaming.runner import FILES_PER_BATCH, read_stream

JOB_MODULES = (
    analysis,
    report,
    ingest,
    maintenance,
    quality,
    exploration,
    distributions,
    sketches,
    splitting,
    training,
    selection,
    diagnostics,
    promotion,
    serving,
    collaborative,
)

# Maps each stream name to its job builder and source table.
STREAMS = {
    "ingest_lines": (feed.ingest_lines, "rating_lines"),
    "movie_stats": (feed.movie_stats, "rating_feed"),
    "genre_stats": (feed.genre_stats, "rating_feed"),
    "daily_ratings": (feed.daily_ratings, "rating_feed"),
    "latest_ratings": (feed.latest_ratings, "rating_feed"),
    "score_requests": (scoring.score_requests, "score_requests"),
    "model_error": (scoring.model_error, "rating_feed"),
    "user_effects": (scoring.user_effects, "rating_feed"),
}


def discover_batch_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir) -> DataFrame`` functions in the job modules."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        and all(param.default is not param.empty for param in _get_job_parameters(job))
        and inspect.signature(job).return_annotation == "DataFrame"
    }


def build_parser(
    modules: Sequence[ModuleType], with_streams: bool
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelwise", description="Run a job on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    for name, job in discover_batch_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=docstring)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="the folder with the input tables or exports"
        )
        command.add_argument(
            "--result", help="a folder to write the returned rows to, as Parquet"
        )
        for param in _get_job_parameters(job):
            flag = "--" + param.name.replace("_", "-")
            if param.default is False:
                command.add_argument(flag, action="store_true")
            elif isinstance(param.default, tuple):
                command.add_argument(flag, type=float, nargs="+", default=param.default)
            else:
                arg_type = str if param.default is None else type(param.default)
                command.add_argument(flag, type=arg_type, default=param.default)
    if with_streams:
        summary = "Keep a table up to date as files arrive."
        _add_stream_options(commands.add_parser("stream", help=summary))
    versions = commands.add_parser(
        "versions", help="List a result's versions, or go back one."
    )
    versions.add_argument(
        "folder", help="the folder that holds the version-NNNNNN folders"
    )
    versions.add_argument(
        "--roll-back", metavar="REASON", help="withdraw the current version"
    )
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "inbox", help="the folder into which Parquet files are delivered"
    )
    parser.add_argument(
        "output_dir", help="the folder for the job's tables and checkpoints"
    )
    parser.add_argument(
        "--data-dir", help="the folder with the catalogue, if the job needs it"
    )
    parser.add_argument(
        "--model-dir", help="the folder of a saved model, if the job needs one"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    with_streams: bool = True,
) -> None:
    options = build_parser(modules, with_streams).parse_args(argv)
    spark = build_session(options.master)
    handler = {"stream": _run_stream, "versions": _run_versions}.get(
        options.command, _run_batch
    )
    handler(spark, options).show(options.rows, truncate=60)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = options.job
    kwargs = {
        param.name: getattr(options, param.name) for param in _get_job_parameters(job)
    }
    result_df = job(spark, options.data_dir, **kwargs)
    if options.result is None:
        return result_df
    result_df.write.mode("errorifexists").parquet(options.result)
    return spark.read.schema(result_df.schema).parquet(options.result)


def _run_versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = VersionStore(TableFolder(spark, options.folder))
    if options.roll_back is not None:
        store.roll_back(options.roll_back)
    return store.history()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    def require_option(name: str) -> str:
        if getattr(options, name) is None:
            raise SystemExit(
                f"The stream {options.name} needs --{name.replace('_', '-')}"
            )
        return getattr(options, name)

    build_job, table = STREAMS[options.name]
    params = inspect.signature(build_job).parameters
    inputs = {}
    if "movies" in params and (
        options.data_dir or params["movies"].default is not None
    ):
        inputs["movies"] = read_movies(spark, require_option("data_dir"))
    if "model" in params:
        inputs["model"] = load_model(TableFolder(spark, require_option("model_dir")))
    stream_df = read_stream(spark, options.inbox, table, options.files_per_batch)
    job = build_job(stream_df, folder=TableFolder(spark, options.output_dir), **inputs)
    return job.run(processingTime=options.every) if options.every else job.catch_up()
