"""Command-line interface with one subcommand per job, plus ``query`` for built-in analyses.

Arguments are derived from each function's signature: required parameters become positional
arguments and the rest become options. Each field of a settings dataclass gets its own option.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from starweave.jobs import (
    deliveries,
    ingest,
    predict,
    refresh,
    release,
    similar,
    streams,
    tables,
    train,
    upsert,
)
from starweave.plans.scratch import scratch_scope
from starweave.queries import ingestion, models, neighbors, preparation, similarity
from starweave.queries import streams as stream_queries
from starweave.session import build_session
from starweave.sources.sinks import write_table

JOB_MODULES = (
    similar,
    predict,
    release,
    train,
    tables,
    ingest,
    upsert,
    refresh,
    deliveries,
    streams,
)
QUERY_MODULES = (preparation, ingestion, similarity, neighbors, models, stream_queries)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected recommendation command."""
    jobs = public_functions(JOB_MODULES)
    queries = public_functions(QUERY_MODULES)
    description = "Recommendation jobs over star ratings, on Spark."
    run_command(build_parser("starweave", description, jobs, queries).parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Run a parsed command and optionally show or save its result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starweave").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = args.function(spark, **_call_arguments(args))
        if result is None:
            return
        if args.save_result:
            result = write_table(result, args.save_result)
        if args.show:
            result.show(args.show, truncate=False)


def build_parser(
    prog: str, description: str, jobs: Sequence[Callable], queries: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and the queries nested under ``query``."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        _add_command(subparsers, job, rows_shown=0)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made analysis of a dataset folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries:
        _add_command(query_subparsers, query, rows_shown=20)
    return parser


def public_functions(modules: Sequence[ModuleType]) -> list[Callable]:
    """Return the public functions defined in the given modules, excluding imported ones."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def _parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def _help_text(obj: object) -> str:
    return inspect.getdoc(obj).replace("``", "")


def _add_command(subparsers, function: Callable, rows_shown: int) -> None:
    description = _help_text(function)
    parser = subparsers.add_parser(
        _to_kebab_case(function.__name__),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(function=function)
    for parameter in _parameters(function):
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif dataclasses.is_dataclass(parameter.default):
            group = parser.add_argument_group(
                parameter.name, _help_text(parameter.default)
            )
            for name, default in dataclasses.asdict(parameter.default).items():
                _add_option(group, name, default)
        else:
            _add_option(parser, parameter.name, parameter.default)
    parser.add_argument(
        "--show",
        type=int,
        default=rows_shown,
        metavar="ROWS",
        help="print rows of the result",
    )
    parser.add_argument(
        "--save-result", metavar="PATH", help="write the result as Parquet"
    )


def _add_option(parser, name: str, default: object) -> None:
    flag = f"--{_to_kebab_case(name)}"
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def _call_arguments(args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(parameter.default):
            return getattr(args, parameter.name)
        fields = {
            name: getattr(args, name) for name in dataclasses.asdict(parameter.default)
        }
        return dataclasses.replace(parameter.default, **fields)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _parameters(args.function)
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
