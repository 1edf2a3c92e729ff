"""Shared CLI options and the helpers that parse and resolve them."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.loading.table import DEFAULT_NAME, OrdersTable
from ordermill.plans.live_extract import read_one_instant
from ordermill.quality.checks import MINIMUM_ROWS, Check, no_row_breaks, standard_checks
from ordermill.quality.rules import Rule
from ordermill.reports.display import log_reports
from ordermill.schema import ORDER_COLUMNS, ORDER_SCHEMA
from ordermill.snapshots.root import SnapshotRoot
from ordermill.sources.jdbc import DEFAULT_RANGES, Connection, DatabaseTable, conform
from ordermill.sources.storage import Folder, write_table

Command = Callable[[SparkSession, Namespace], None]
OptionGroup = Callable[[ArgumentParser], None]


def add_command(
    subparsers: Any, name: str, handler: Command, *option_groups: OptionGroup
) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``handler`` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_options in option_groups:
        add_options(parser)
    return parser


def source_options(parser: ArgumentParser) -> None:
    """Add options for the orders source: Parquet, snapshot, database, warehouse folder or Spark catalog (default)."""
    source = parser.add_argument_group("where the orders are")
    location = source.add_mutually_exclusive_group()
    location.add_argument("--parquet", help="in this Parquet file or folder")
    location.add_argument(
        "--snapshot",
        metavar="ROOT",
        help="in the newest finished run of this output root",
    )
    location.add_argument(
        "--secret-file",
        dest="database",
        type=_load_connection,
        metavar="FILE",
        help="in this database",
    )
    location.add_argument(
        "--home", help="in the table that seed, load or restore made in this folder"
    )
    source.add_argument(
        "--table",
        default=DEFAULT_NAME,
        help="the table in the database, the folder or the catalog",
    )
    source.add_argument(
        "--as-of",
        type=instant,
        metavar="TIME",
        help="take the run that was newest at this time",
    )
    source.add_argument(
        "--ranges",
        type=int,
        default=DEFAULT_RANGES,
        help="parallel database connections",
    )
    source.add_argument(
        "--bounds",
        type=int,
        nargs=2,
        metavar="KEY",
        help="key bounds that divide the ranges",
    )
    source.add_argument(
        "--change-log",
        metavar="TABLE",
        help="read a live table as of one instant of this log",
    )


def root_option(parser: ArgumentParser) -> None:
    """Add the ``--root`` option for the snapshot root folder."""
    parser.add_argument("--root", required=True, help="the folder that holds the runs")


def check_options(parser: ArgumentParser) -> None:
    """Add options for the minimum row count and custom data quality rules."""
    parser.add_argument(
        "--min-rows",
        type=int,
        default=MINIMUM_ROWS,
        help="the row count that the checks expect",
    )
    parser.add_argument(
        "--rule",
        dest="rules",
        action="append",
        default=[],
        type=assignment,
        metavar="NAME=SQL",
        help="a further condition that no row may break, as in paid='order_amount > 0'; may be repeated",
    )


def output_option(parser: ArgumentParser) -> None:
    """Add the ``--output`` option for writing results as well as logging them."""
    parser.add_argument(
        "--output", help="a folder in which to store each result as a new Parquet table"
    )


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` tuple."""
    name, _, value = text.partition("=")
    if not name.isidentifier() or not value:
        raise ArgumentTypeError("expected a name, '=' and a value")
    return name, value


def get_selected_checks(options: Namespace) -> list[Check]:
    """Return the standard and custom checks configured by :func:`check_options`."""
    custom_checks = (
        no_row_breaks(Rule(name, expr(condition))) for name, condition in options.rules
    )
    return [*standard_checks(options.min_rows), *custom_checks]


def read_source_orders(
    spark: SparkSession, options: Namespace, prior_snapshot: DataFrame | None = None
) -> DataFrame:
    """Read the orders selected by :func:`source_options`. ``prior_snapshot`` helps balance JDBC partitions."""
    if options.as_of and not options.snapshot:
        raise ValueError("--as-of goes with --snapshot")
    if options.change_log and not options.database:
        raise ValueError("--change-log goes with --secret-file")
    if options.database:
        return _read_database_orders(spark, options, prior_snapshot)
    if options.snapshot:
        return SnapshotRoot(Folder(spark, options.snapshot)).read_newest_finished(
            options.as_of
        )
    if options.home:
        return OrdersTable(Folder(spark, options.home), options.table).read()
    orders = (
        spark.read.parquet(options.parquet)
        if options.parquet
        else spark.table(options.table)
    )
    return orders.select(*ORDER_COLUMNS)


def deliver(
    spark: SparkSession, options: Namespace, results: Mapping[str, DataFrame]
) -> None:
    """Write the full results to the :func:`output_option` folder, if set, and log them."""
    if options.output:
        results = {
            name: write_table(df, Folder(spark, options.output) / name)
            for name, df in results.items()
        }
    log_reports(spark, results)


def _read_database_orders(
    spark: SparkSession, options: Namespace, prior_snapshot: DataFrame | None
) -> DataFrame:
    table = DatabaseTable(options.database, options.table)
    if options.bounds:
        orders = table.read_between(spark, options.bounds, options.ranges)
    elif prior_snapshot is not None:
        orders = table.read_like(prior_snapshot, options.ranges)
    else:
        orders = table.read_around_jumps(spark, table.bounds(spark), options.ranges)
    if not options.change_log:
        return conform(orders, ORDER_SCHEMA)
    change_log = DatabaseTable(options.database, options.change_log, "change_id")
    return read_one_instant(orders, change_log, options.ranges).orders


def _load_connection(secret_file: str) -> Connection:
    try:
        return Connection.from_secret(
            json.loads(Path(secret_file).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError, KeyError) as error:
        raise ArgumentTypeError(
            f"not a readable database secret ({type(error).__name__})"
        ) from None
