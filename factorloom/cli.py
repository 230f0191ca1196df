"""Command-line interface: ``python -m factorloom <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.experiments.launch import iteration_sweep, restarts, show_results
from factorloom.experiments.trials import ALGORITHMS
from factorloom.ml import NMF, NMFModel
from factorloom.operators.ratings import usable
from factorloom.operators.recommend import recommend
from factorloom.queries import (
    components,
    evaluation,
    experiments,
    factors,
    preparation,
    recommendations,
    streams,
    topics,
    training,
)
from factorloom.session import start_session
from factorloom.sources import filesystem
from factorloom.sources.committed import AppendTable
from factorloom.sources.ratings import COLUMNS, convert_ratings, load_ratings
from factorloom.sources.result_logs import format_results

_JOB_MODULES = (
    preparation,
    factors,
    training,
    evaluation,
    experiments,
    recommendations,
    components,
    topics,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    options.run(start_session(master=options.master), options)


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite CSV ratings as a typed Parquet copy."""
    convert_ratings(
        spark, options.source, options.target, options.partitions, options.header
    )


def _sweep(spark: SparkSession, options: argparse.Namespace) -> None:
    """Measure training time and error against the number of iterations."""
    iteration_sweep(
        spark,
        options.source,
        options.algorithm,
        options.rank,
        options.partitions,
        options.min_iter,
        options.max_iter,
        options.step,
        options.trials,
        header=options.header,
        log=options.log,
        sweeps=options.sweeps,
        seed=options.seed,
    )


def _restarts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train with random restarts and show the training time and error of each trial."""
    results = restarts(
        spark,
        options.source,
        options.algorithm,
        options.rank,
        options.partitions,
        options.max_iter,
        options.trials,
        sweeps=options.sweeps,
        header=options.header,
        columns=options.columns,
        seed=options.seed,
    )
    show_results(results)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Factorize the usable ratings of a file and save the model."""
    if filesystem.exists(spark, options.model):
        raise FileExistsError(f"{options.model} already exists")
    estimator = NMF(
        rank=options.rank,
        maxIter=options.max_iter,
        maxInternIter=options.sweeps,
        regParam=options.ridge,
        tol=options.tol,
        seed=options.seed,
        finalStorageLevel="NONE",
    )
    estimator.fit(usable(load_ratings(spark, options.source, options.header))).save(
        options.model
    )


def _recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each user's top recommendations, excluding items they have already rated."""
    seen = load_ratings(spark, options.source, options.header)
    model = NMFModel.load(options.model).factors
    recommend(model, seen, count=options.count).write.parquet(options.target)


def _export_log(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a sweep's log as text lines: trial,max_iter,train_ms,relative_error."""
    results = AppendTable(spark, options.log).read()
    sorted_results = results.orderBy(
        "dataset", "algorithm", "model_rank", "max_iter", "trial"
    )
    format_results(sorted_results).write.text(options.target)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = jobs()[options.name]
    if options.output_dir and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.name} keeps no output of its own; use --result")
    result = job(spark, options.data_dir, *filter(None, [options.output_dir]))
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "factorloom", description="Non-negative matrix factorization."
    )
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **kwargs: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_ratings_command(
        name: str, handler: Callable, sweeps: int | None = None
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "source", help="CSV ratings, or a Parquet copy named *.parquet"
        )
        subparser.add_argument(
            "--header", action="store_true", help="skip line 1 of each CSV file"
        )
        if sweeps:
            subparser.add_argument(
                "--sweeps", type=int, default=sweeps, help="HALS sweeps per update"
            )
            subparser.add_argument("--seed", type=int, default=0)
        return subparser

    convert_parser = add_ratings_command("convert", _convert)
    convert_parser.add_argument(
        "target", help="a new folder; name it *.parquet to load it later"
    )
    convert_parser.add_argument("partitions", type=int)

    sweep_parser = add_ratings_command("sweep", _sweep, sweeps=5)
    sweep_parser.add_argument("algorithm", choices=ALGORITHMS)
    sweep_parser.add_argument("rank", type=int)
    sweep_parser.add_argument("partitions", type=int)
    sweep_parser.add_argument(
        "min_iter", type=int, help="first iteration count; -1 for 1, 2, 4, 8, 16"
    )
    sweep_parser.add_argument("max_iter", type=int, help="end of the range, excluded")
    sweep_parser.add_argument("step", type=int)
    sweep_parser.add_argument("trials", type=int)
    sweep_parser.add_argument(
        "--log", help="results table to append to and resume from"
    )

    restarts_parser = add_ratings_command("restarts", _restarts, sweeps=10)
    restarts_parser.add_argument("algorithm", choices=ALGORITHMS)
    for name in ("rank", "partitions", "max_iter", "trials"):
        restarts_parser.add_argument(name, type=int)
    restarts_parser.add_argument(
        "--columns", nargs=3, default=COLUMNS, metavar=("USER", "ITEM", "RATING")
    )

    train_parser = add_ratings_command("train", _train, sweeps=10)
    train_parser.add_argument("model", help="a new folder")
    train_parser.add_argument("--rank", type=int, default=10)
    train_parser.add_argument("--max-iter", type=int, default=10)
    train_parser.add_argument("--ridge", type=float, default=0.0)
    train_parser.add_argument("--tol", type=float, default=0.0)

    recommend_parser = add_ratings_command("recommend", _recommend)
    recommend_parser.add_argument("model")
    recommend_parser.add_argument("target", help="a new folder")
    recommend_parser.add_argument("--count", type=int, default=10)

    export_parser = add_command("export-log", _export_log)
    export_parser.add_argument("log")
    export_parser.add_argument("target", help="a new folder")

    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in jobs().items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    job_parser = add_command(
        "job", _job, epilog=f"jobs:\n{jobs_help}", formatter_class=raw_formatter
    )
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output-dir", help="where the job keeps its tables and resumes from"
    )
    job_parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    return parser
