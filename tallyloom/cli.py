"""Run any query or job from the command line.

Every entry point is a command, and its keyword arguments are the command's options.
"""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyloom.operators.calculations import Calculation
from tallyloom.plans.credit import jobs as credit_jobs
from tallyloom.plans.credit import queries as credit_queries
from tallyloom.plans.evaluation import jobs as evaluation_jobs
from tallyloom.plans.evaluation import queries as evaluation_queries
from tallyloom.plans.learning import jobs as learning_jobs
from tallyloom.plans.learning import queries as learning_queries
from tallyloom.plans.listings import jobs as listing_jobs
from tallyloom.plans.listings import models as listing_models
from tallyloom.plans.listings import queries as listing_queries
from tallyloom.plans.listings import scoring as listing_scoring
from tallyloom.plans.logs import queries as log_queries
from tallyloom.plans.market import jobs as market_jobs
from tallyloom.plans.market import queries as market_queries
from tallyloom.plans.movies import jobs as movie_jobs
from tallyloom.plans.movies import queries as movie_queries
from tallyloom.session import build_session
from tallyloom.sources.files import REPORT_FORMATS
from tallyloom.streaming import market as market_streams
from tallyloom.streaming import studies as study_streams

ModuleSequence = Sequence[types.ModuleType]

_MODULES = (
    movie_queries,
    movie_jobs,
    learning_queries,
    learning_jobs,
    study_streams,
    listing_queries,
    listing_jobs,
    listing_models,
    listing_scoring,
    credit_queries,
    credit_jobs,
    market_queries,
    market_jobs,
    market_streams,
    evaluation_queries,
    evaluation_jobs,
    log_queries,
)

# argparse settings for each parameter type; all other types are parsed as JSON.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "*", "type": int},
}
_JSON_ARGPARSE_KWARGS = {"type": json.loads, "metavar": "JSON"}


def discover_entry_points(
    modules: ModuleSequence = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return queries and jobs by name: public functions taking ``spark, data_dir`` first."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(modules: ModuleSequence = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry point."""
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_entry_points(modules).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "data_dir", help="local or remote folder, or JDBC URL, of the input"
        )
        for parameter in inspect.signature(function).parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.annotation is not Calculation
            ):
                _add_option(command, parameter)
        command.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        command.add_argument(
            "--save", metavar="PATH", help="new folder to write the result to"
        )
        command.add_argument("--save-format", choices=REPORT_FORMATS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None, modules: ModuleSequence = _MODULES) -> None:
    """Run one command, and save or print its result."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)

    function = discover_entry_points(modules)[args.command]
    parameters = inspect.signature(function).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    result = function(build_session(args.command, args.master), **options)
    if args.save:
        REPORT_FORMATS[args.save_format].write(result, args.save, mode="errorifexists")
    else:
        result.show(args.show, truncate=False)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    required = parameter.default is parameter.empty
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}".replace("%", "%%"),
        **_ARGPARSE_KWARGS_BY_TYPE.get(param_type, _JSON_ARGPARSE_KWARGS),
    )
