"""CLI commands for merging changes or staged rows into a stored copy of the orders table."""

from argparse import ArgumentParser, Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.changes.merge import merge_changes, upsert_staged
from ordermill.cli.options import (
    add_command,
    read_source_orders,
    instant,
    source_options,
)
from ordermill.reports.display import log_reports
from ordermill.reports.summary import row_count
from ordermill.schema import CHANGE_SCHEMA, STAGED_SCHEMA
from ordermill.sources.storage import Folder
from ordermill.sources.versioned import VersionedTable


def add_commands(subparsers: Any) -> None:
    """Register the ``merge`` and ``upsert`` subcommands."""
    merge_parser = add_command(
        subparsers, "merge", _run_merge, source_options, _add_target_option
    )
    merge_parser.add_argument(
        "--changes", required=True, help="the change feed, as a Parquet file or folder"
    )
    merge_parser.add_argument(
        "--until",
        type=instant,
        metavar="TIME",
        help="apply only the changes made before this",
    )

    upsert_parser = add_command(
        subparsers, "upsert", _run_upsert, source_options, _add_target_option
    )
    upsert_parser.add_argument(
        "--landed", required=True, help="the landed rows, as a Parquet file or folder"
    )
    upsert_parser.add_argument(
        "--quarantine",
        required=True,
        help="the folder in which the invalid ones get a new version",
    )


def _add_target_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target",
        required=True,
        help="the folder in which the merged table gets a new version",
    )


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Apply a change feed's inserts, updates and deletes to the orders and write a new table version."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(options.changes)
    if options.until:
        changes = changes.filter(col("changed_at") < options.until)
    target = VersionedTable(Folder(spark, options.target))
    target.publish(merge_changes(read_source_orders(spark, options), changes))
    log_reports(spark, _sizes(target))


def _run_upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest valid staged row for each order and quarantine invalid rows."""
    staged = spark.read.schema(STAGED_SCHEMA).parquet(options.landed)
    target, quarantine = (
        VersionedTable(Folder(spark, path))
        for path in (options.target, options.quarantine)
    )
    upsert_staged(read_source_orders(spark, options), staged, target, quarantine)
    log_reports(spark, _sizes(target, quarantine))


def _sizes(*tables: VersionedTable) -> dict[str, DataFrame]:
    return {table.latest().path: row_count(table.read()) for table in tables}
