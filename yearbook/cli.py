"""Command-line interface that exposes each job and query as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from yearbook.errors import YearbookError
from yearbook.jobs import answers, ingest, marts, releases, settings, upkeep, warehouse
from yearbook.operators.analytics import queries as analytics_queries
from yearbook.operators.audits import queries as audit_queries
from yearbook.operators.ingest import queries as ingest_queries
from yearbook.operators.marts import queries as mart_queries
from yearbook.operators.models import queries as model_queries
from yearbook.operators.requests import queries as request_queries
from yearbook.operators.serving import queries as serving_queries
from yearbook.session import build_session
from yearbook.streaming import queries as streams

_MODULES = [
    ingest,
    marts,
    warehouse,
    releases,
    upkeep,
    settings,
    answers,
    streams,
    audit_queries,
    ingest_queries,
    mart_queries,
    serving_queries,
    request_queries,
    analytics_queries,
    model_queries,
]

# Keyword arguments passed to argparse's `add_argument` for each parameter type.
_OPTION_STYLES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
}


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions defined in ``modules`` whose first parameters are (spark, data_dir), keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> int:
    """Run one command. The exit status is 1 for a Yearbook or Spark analysis error, and 2 for invalid arguments."""
    options = vars(_build_parser(modules).parse_args(argv))
    function = options.pop("function")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("yearbook").setLevel(logging.INFO)
    try:
        result_df = function(build_session(), **options)
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show(truncate=False)
    except (YearbookError, AnalysisException) as error:
        print(f"{function.__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yearbook", description="Country x indicator x year statistics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the whole result; by default its start is shown",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type = parameter.annotation
    if isinstance(option_type, UnionType):
        (option_type,) = set(get_args(option_type)) - {NoneType}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help=None if parameter.default is None else f"default: {parameter.default}",
        **_OPTION_STYLES[option_type],
    )
