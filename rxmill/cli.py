"""Command-line interface with one subcommand per job, report and stream.

A command is a public function that takes a session and returns a DataFrame. Its other parameters
become options, and the first line of its docstring becomes its help text.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rxmill.plans.claims import jobs as claims_jobs
from rxmill.plans.claims import queries as claims_queries
from rxmill.plans.feed import jobs as feed_jobs
from rxmill.plans.feed import queries as feed_queries
from rxmill.plans.integrity import queries as integrity_queries
from rxmill.plans.oncology import jobs as oncology_jobs
from rxmill.plans.oncology import queries as oncology_queries
from rxmill.plans.providers import queries as provider_queries
from rxmill.plans.sales import jobs as sales_jobs
from rxmill.plans.sales import queries as sales_queries
from rxmill.plans.workforce import queries as workforce_queries
from rxmill.session import build_session
from rxmill.streaming import claims, feed, oncology, presence, sales

_JOB_MODULES = (claims_jobs, oncology_jobs, sales_jobs, feed_jobs)
_STREAM_MODULES = (claims, oncology, sales, feed, presence)
_REPORT_MODULES = (
    claims_queries,
    oncology_queries,
    provider_queries,
    sales_queries,
    feed_queries,
    integrity_queries,
    workforce_queries,
)

_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
}


def _is_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_session = list(signature.parameters)[:1] == ["spark"]
    is_public = not function.__name__.startswith("_")
    return is_public and takes_session and signature.return_annotation is DataFrame


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all command functions, keyed by name."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_STREAM_MODULES, *_REPORT_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_command(function)
    }


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        kwargs = dict(_ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {}))
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("options of every command")
    group.add_argument(
        "--save-to", help="write the whole result to this new Parquet folder"
    )
    group.add_argument(
        "--show", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    group.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="rxmill", description="Claims and sales jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands().items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=inspect.getdoc(function),
            parents=[common_parser],
        )
        subparser.set_defaults(run=function)
        _add_options(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, optionally save its result, and print the first rows."""
    options = vars(_build_parser().parse_args(argv))
    run, save_to, show, master = map(options.pop, ("run", "save_to", "show", "master"))
    spark = build_session(master)
    result = run(spark, **options)
    if save_to:
        result.write.parquet(save_to)
        result = spark.read.parquet(save_to)
    if show:
        result.show(show, truncate=False)
