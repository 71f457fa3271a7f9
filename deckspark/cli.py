"""Command-line interface: ``python -m deckspark JOB SOURCE OUTPUT [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from deckspark.jobs import (
    cards,
    collection,
    decklists,
    decks,
    learning,
    matches,
    pages,
    players,
    sheets,
    steps,
)
from deckspark.schemas import TABLE_SCHEMAS
from deckspark.session import build_session
from deckspark.sources.inputs import validate_tables, has_table
from deckspark.sources.tables import overwrite_table
from deckspark.streaming import decks as deck_streams
from deckspark.streaming import matches as match_streams

Jobs = dict[str, Callable[..., DataFrame]]


def jobs_in(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = jobs_in(
    pages,
    decklists,
    sheets,
    collection,
    cards,
    decks,
    matches,
    players,
    learning,
    deck_streams,
    match_streams,
    steps,
)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job's keyword parameter, inferring its type from the annotation."""
    arg_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    if arg_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(parameter.annotation) is Sequence:
        kwargs = {"nargs": "+", "type": arg_type}
    else:
        kwargs = {"type": _moment if arg_type is datetime else arg_type}
    flag = f"--{parameter.name.replace('_', '-')}"
    subparser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from its docstring and signature."""
    parser = argparse.ArgumentParser(prog="deckspark", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "source", help="data folder, or the files that the job reads"
        )
        subparser.add_argument("output", help="folder for the job's tables and files")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                _add_option(subparser, parameter)
    return parser


def run_job(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    jobs: Jobs = JOBS,
    **options,
) -> DataFrame:
    """Run a job, writing its result to ``output/results/<job>`` if it has no ``output`` parameter.

    Source tables are validated first, since a missing column would silently be read as null.
    """
    validate_tables(
        spark,
        source,
        *(name for name in TABLE_SCHEMAS if has_table(spark, source, name)),
    )
    if "output" in inspect.signature(jobs[job]).parameters:
        return jobs[job](spark, source, output, **options)
    return overwrite_table(
        jobs[job](spark, source, **options), f"{output}/results/{job}"
    )


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    args = build_parser(jobs).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run_job(spark, jobs=jobs, **vars(args)).show(truncate=40)
