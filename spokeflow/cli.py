"""Run the warehouse's jobs and queries.

Exit status: 0 success, 1 job failed, 2 usage error, 3 data tests failed, 4 another run is active.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import SparkSession

from spokeflow import settings
from spokeflow.commands import (
    COMMANDS,
    DataTestsFailed,
    UsageError,
    resolve_source_catalog,
)
from spokeflow.functions.clock import utc
from spokeflow.models.star import HourRange
from spokeflow.named_queries import named_queries
from spokeflow.plans.lease import RunInProgressError
from spokeflow.session import build_session
from spokeflow.sinks.names import NameTakenError
from spokeflow.sinks.scratch import temporary_scratch
from spokeflow.sinks.store import MissingTableError
from spokeflow.warehouse import Warehouse

logger = logging.getLogger(__name__)

EXIT_STATUS = {
    MissingTableError: 1,
    NameTakenError: 1,
    UsageError: 2,
    DataTestsFailed: 3,
    RunInProgressError: 4,
}

_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: utc,
    HourRange: HourRange.parse,
}
_INJECTED_COMMAND_PARAMS = ("warehouse",)
_INJECTED_QUERY_PARAMS = ("spark", "source", "destination")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    spark = spark or build_session()
    options.destination = options.destination or spark.conf.get(
        settings.DESTINATION, None
    )
    try:
        with temporary_scratch(spark):
            options.handler(spark, options)
    except tuple(EXIT_STATUS) as error:
        logger.error("%s", error)
        return EXIT_STATUS[type(error)]
    return 0


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    if not options.destination:
        raise UsageError(f"give --destination or set {settings.DESTINATION}")
    options.function(
        Warehouse(spark, options.destination),
        **_get_cli_arguments(options, _INJECTED_COMMAND_PARAMS),
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query. `--destination` is read-only; tables the query writes go to `--store-in` or are discarded."""
    if not (options.source or options.database or options.destination):
        raise UsageError("give --source, --database or --destination to read from")
    catalog = resolve_source_catalog(
        Warehouse(spark, options.destination), options.source, options.database
    )
    destination_kwargs = {"destination": options.store_in} if options.store_in else {}
    result = options.function(
        spark,
        catalog,
        **destination_kwargs,
        **_get_cli_arguments(options, _INJECTED_QUERY_PARAMS),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("spokeflow", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for function in COMMANDS:
        command_parser = _add_subcommand(
            subparsers.add_parser,
            function.__name__.replace("_", "-"),
            function,
            _INJECTED_COMMAND_PARAMS,
        )
        command_parser.add_argument(
            "--destination",
            help=f"the warehouse's folder (default: {settings.DESTINATION})",
        )
        command_parser.set_defaults(handler=_run_command)

    query_command = subparsers.add_parser("query", help="Run one of the named queries.")
    query_subparsers = query_command.add_subparsers(metavar="name", required=True)
    for name, function in named_queries().items():
        query_parser = _add_subcommand(
            query_subparsers.add_parser, name, function, _INJECTED_QUERY_PARAMS
        )
        query_parser.add_argument(
            "--source", help="read the source tables from this folder of Parquet tables"
        )
        query_parser.add_argument(
            "--database", help="read them from this database of the session's catalog"
        )
        query_parser.add_argument(
            "--destination", help="read them from this warehouse's raw tables"
        )
        query_parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        query_parser.add_argument(
            "--show",
            type=int,
            default=20,
            help="without --output, print this many rows",
        )
        if "destination" in inspect.signature(function).parameters:
            query_parser.add_argument(
                "--store-in",
                help="keep the tables that the query stores in this warehouse",
            )
        query_parser.set_defaults(handler=_run_query, store_in=None)
    return parser


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    function: Callable,
    injected_params: Sequence[str],
) -> argparse.ArgumentParser:
    """Add a subcommand for `function`, mapping required parameters to positional arguments and the rest to options."""
    description = inspect.getdoc(function)
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    for parameter in _get_cli_parameters(function, injected_params):
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name, type=_CONVERTERS[param_type])
        elif param_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=_CONVERTERS[param_type],
                default=default,
                help=default and f"default: {default}",
            )
    parser.set_defaults(function=function)
    return parser


def _get_cli_parameters(
    function: Callable, injected_params: Sequence[str]
) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name not in injected_params
    ]


def _get_cli_arguments(
    options: argparse.Namespace, injected_params: Sequence[str]
) -> dict[str, Any]:
    return {
        parameter.name: vars(options)[parameter.name]
        for parameter in _get_cli_parameters(options.function, injected_params)
    }
