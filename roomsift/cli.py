"""Command-line interface: ``python -m roomsift JOB DATA_DIR OUTPUT_DIR [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roomsift.plans import (
    backfill,
    catalogs,
    estimates,
    feed,
    leads,
    live,
    logs,
    pages,
    portal,
    publishing,
    rules,
    steps,
    triage,
)
from roomsift.session import build_session
from roomsift.sources.sinks import write_table

log = logging.getLogger(__name__)

JOB_MODULES = (
    *(feed, triage, rules, pages, portal, backfill),
    *(publishing, leads, estimates, catalogs, logs, live, steps),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="roomsift")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("output_dir", help="folder for the results")
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    option = "--" + param.name.replace("_", "-")
    value_type, *_ = typing.get_args(param.annotation) or [param.annotation]
    if value_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=param.default
        )
    elif param.default is param.empty:
        parser.add_argument(option, type=value_type, required=True)
    else:
        parser.add_argument(
            option,
            type=value_type,
            nargs="+" if typing.get_origin(param.annotation) is Sequence else None,
            default=param.default,
            help="default: %(default)s",
        )


def run(
    spark: SparkSession, job: str, data_dir: str, output_dir: str, **options: object
) -> None:
    """Run a job. Report jobs have no sink of their own, so their result is written to ``<output_dir>/<job>``."""
    job_func = discover_jobs()[job]
    if "output_dir" in inspect.signature(job_func).parameters:
        job_func(spark, data_dir, output_dir, **options)
    else:
        path = f"{output_dir}/{job}"
        log.info(
            "%d rows written to %s",
            write_table(job_func(spark, data_dir, **options), path),
            path,
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and log its report."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roomsift").setLevel(logging.INFO)
    run(build_session(f"roomsift {args.job}"), **vars(args))
