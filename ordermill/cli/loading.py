"""CLI commands for creating and loading the orders table."""

from argparse import ArgumentParser, Namespace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from ordermill.cli.options import add_command, deliver, output_option, root_option
from ordermill.loading.table import DEFAULT_NAME, OrdersTable
from ordermill.plans.restore import restore
from ordermill.plans.seed import DEFAULT_ORDERS, create_and_seed
from ordermill.snapshots.root import SnapshotRoot
from ordermill.snapshots.runs import finished_runs
from ordermill.sources.storage import Folder


def add_commands(subparsers: Any) -> None:
    """Register the ``seed``, ``load`` and ``restore`` subcommands."""
    seed_parser = add_command(subparsers, "seed", _run_seed, _add_new_table_options)
    seed_parser.add_argument(
        "--rows", type=int, default=DEFAULT_ORDERS, help="how many orders to invent"
    )
    seed_parser.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same rows"
    )
    seed_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the newest order date (default: today)",
    )

    load_parser = add_command(
        subparsers, "load", _run_load, _add_new_table_options, output_option
    )
    load_parser.add_argument("inserts", help="a Parquet file or folder of insert lines")

    add_command(
        subparsers, "restore", _run_restore, _add_new_table_options, root_option
    )


def _add_new_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--home",
        required=True,
        help="the folder in which the table gets a folder of its own",
    )
    parser.add_argument(
        "--table", default=DEFAULT_NAME, help="namespace.table in Spark's catalog"
    )


def _run_seed(spark: SparkSession, options: Namespace) -> None:
    """Recreate the orders table and seed it with synthetic orders."""
    create_and_seed(
        Folder(spark, options.home),
        options.table,
        options.rows,
        options.seed,
        options.as_of,
    )


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Recreate the orders table and load each insert batch atomically."""
    inserts = spark.read.parquet(options.inserts)
    warehouse_dir = Folder(spark, options.home)
    report = OrdersTable.recreate(warehouse_dir, options.table).load_batches(inserts)
    options.output = options.output or warehouse_dir.create_unique("load-report").path
    deliver(spark, options, {"batches": report.batches, "refusals": report.refusals})


def _run_restore(spark: SparkSession, options: Namespace) -> None:
    """Restore the orders table from the latest completed snapshot, preserving keys and UUIDs."""
    root = SnapshotRoot(Folder(spark, options.root))
    restore(
        root,
        finished_runs(root.run_log()),
        OrdersTable(Folder(spark, options.home), options.table),
    )
