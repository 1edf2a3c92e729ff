"""Read-only CLI commands: quality checks, reports, SQL and named queries."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from ordermill.cli.options import (
    add_command,
    assignment,
    check_options,
    get_selected_checks,
    read_source_orders,
    deliver,
    instant,
    output_option,
    source_options,
)
from ordermill.plans.report import publish_reports
from ordermill.quality.checks import quality_report
from ordermill.registry import Query, named_queries
from ordermill.sources.catalog import ORDERS_VIEW, run_sql
from ordermill.sources.jdbc import SEEDED_BOUNDS, land
from ordermill.sources.storage import Folder, work_folder

# Parsers for query arguments, keyed by the type of the parameter's default value.
_ARGUMENT_PARSERS = {str: str, int: int, date: date.fromisoformat, datetime: instant}


def add_commands(subparsers: Any) -> None:
    """Register the ``check``, ``report``, ``sql`` and ``query`` subcommands."""
    add_command(
        subparsers, "check", _check, source_options, check_options, output_option
    )

    report_parser = add_command(
        subparsers, "report", _report, source_options, output_option
    )
    report_parser.add_argument(
        "--find-bounds",
        dest="bounds",
        action="store_const",
        const=None,
        help=f"ask the database where its keys lie, rather than assume the {SEEDED_BOUNDS} of a seeded table",
    )
    report_parser.set_defaults(bounds=SEEDED_BOUNDS)

    sql_parser = add_command(subparsers, "sql", _sql, source_options, output_option)
    sql_parser.add_argument("statement", help="a Spark SQL query")
    sql_parser.add_argument(
        "--view",
        default=ORDERS_VIEW,
        help="the name by which the statement knows the orders",
    )

    query_parser = add_command(subparsers, "query", _query, output_option)
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of the queries below",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=assignment,
        metavar="NAME=VALUE",
        help="an argument of the query",
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(map(_synopsis, named_queries().values()))


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run the fourteen standard data quality checks and any custom rules in a single scan."""
    deliver(
        spark,
        options,
        {
            "checks": quality_report(
                read_source_orders(spark, options), get_selected_checks(options)
            )
        },
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Publish the six numbered reports."""
    folder = (
        Folder(spark, options.output)
        if options.output
        else work_folder(spark, "reports")
    )
    orders = read_source_orders(spark, options)
    publish_reports(land(orders) if options.database else orders, folder)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on the orders."""
    deliver(
        spark,
        options,
        {
            "result": run_sql(
                read_source_orders(spark, options), options.statement, options.view
            )
        },
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a data folder."""
    query = named_queries()[options.name]
    param_types = _get_cli_parameters(query)
    if unknown := [name for name, _ in options.set if name not in param_types]:
        raise ValueError(
            f"{options.name} has no argument {unknown[0]}; it takes: {', '.join(param_types) or 'none'}"
        )
    arguments = {
        name: _ARGUMENT_PARSERS[param_types[name]](value) for name, value in options.set
    }
    deliver(spark, options, {options.name: query(spark, options.data, **arguments)})


def _synopsis(query: Query) -> str:
    return f"{query.__name__}({', '.join(_get_cli_parameters(query))})\n    {query.__doc__}"


def _get_cli_parameters(query: Query) -> dict[str, type]:
    """Return the names and types of the query's optional parameters that can be set from the CLI."""
    param_types = {
        name: type(parameter.default)
        for name, parameter in inspect.signature(query).parameters.items()
    }
    return {
        name: param_type
        for name, param_type in param_types.items()
        if param_type in _ARGUMENT_PARSERS
    }
