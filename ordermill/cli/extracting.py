"""CLI commands for writing snapshots."""

from argparse import Namespace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ordermill.cli.options import (
    add_command,
    check_options,
    get_selected_checks,
    read_source_orders,
    root_option,
    source_options,
)
from ordermill.plans.extract import extract, restart
from ordermill.reports.display import log_reports
from ordermill.snapshots import incremental
from ordermill.snapshots.root import SnapshotRoot
from ordermill.snapshots.runs import run_stamp
from ordermill.sources.storage import Folder
from ordermill.sources.versioned import VersionedTable


def add_commands(subparsers: Any) -> None:
    """Register the ``extract``, ``restart`` and ``refresh`` subcommands."""
    extract_parser = add_command(
        subparsers, "extract", _run_extract, source_options, root_option, check_options
    )
    extract_parser.add_argument(
        "--run-id", help="the run's stamp (default: the UTC start)"
    )
    add_command(
        subparsers, "restart", _run_restart, source_options, root_option, check_options
    )

    refresh_parser = add_command(
        subparsers, "refresh", _run_refresh, source_options, root_option
    )
    refresh_parser.add_argument(
        "--target", required=True, help="the folder of the refreshed table and its mark"
    )
    refresh_parser.add_argument(
        "--look-back-days",
        type=float,
        default=incremental.LOOK_BACK.days,
        help="how late an order may arrive",
    )


def _run_extract(spark: SparkSession, options: Namespace) -> None:
    """Run quality checks on the orders, write a verified snapshot tagged with the run id, and report on it."""
    run_id = options.run_id or run_stamp()
    orders, root = _resolve_source_and_root(spark, options)
    extract(orders, root, run_id, get_selected_checks(options))


def _run_restart(spark: SparkSession, options: Namespace) -> None:
    """Rerun the latest extract that was interrupted while writing."""
    orders, root = _resolve_source_and_root(spark, options)
    restart(orders, root, root.run_log(), get_selected_checks(options))


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Incrementally refresh a copy of the latest completed snapshot, reading only recent orders."""
    base = SnapshotRoot(Folder(spark, options.root)).read_newest_finished()
    target = VersionedTable(Folder(spark, options.target))
    refreshed = incremental.refresh(
        read_source_orders(spark, options),
        base,
        target,
        timedelta(options.look_back_days),
    )
    log_reports(
        spark,
        {target.latest().path: refreshed.groupBy("action").count().orderBy("action")},
    )


def _resolve_source_and_root(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, SnapshotRoot]:
    """Return the source orders and snapshot root. JDBC partitions are balanced using the previous snapshot."""
    folder = Folder(spark, options.root)
    prior_snapshot = (
        SnapshotRoot(folder).read_newest_finished() if options.database else None
    )
    orders = read_source_orders(spark, options, prior_snapshot)
    return orders, SnapshotRoot(folder, orders.schema)
