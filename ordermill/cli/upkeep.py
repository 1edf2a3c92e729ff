"""CLI commands for maintaining a snapshot root."""

import logging
from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from ordermill.changes.merge import deleted_orders
from ordermill.cli.options import (
    add_command,
    read_source_orders,
    deliver,
    output_option,
    root_option,
    source_options,
)
from ordermill.reports.display import log_reports
from ordermill.schema import CHANGE_SCHEMA
from ordermill.snapshots import compare, control, evolution, history, upkeep
from ordermill.snapshots.root import SnapshotRoot, partition_totals, run_inventory
from ordermill.snapshots.runs import finished_runs
from ordermill.sources.storage import REPLACED_PREFIX, Folder
from ordermill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def add_commands(subparsers: Any) -> None:
    """Register ``verify``, ``diff``, ``trends``, ``schemas``, ``history``, ``expired`` and ``erase``."""
    add_command(subparsers, "verify", _verify, root_option, output_option)
    add_command(subparsers, "diff", _diff, source_options, root_option, output_option)
    add_command(subparsers, "trends", _trends, root_option, output_option)
    add_command(subparsers, "schemas", _schemas, root_option, output_option)

    history_parser = add_command(subparsers, "history", _history, root_option)
    history_parser.add_argument(
        "--target",
        required=True,
        help="the folder of the history; reuse it to add the new runs",
    )

    expired_parser = add_command(subparsers, "expired", _expired, root_option)
    expired_parser.add_argument(
        "--keep",
        type=int,
        default=upkeep.RETAINED_RUNS,
        help="how many finished runs stay",
    )

    erase_parser = add_command(subparsers, "erase", _erase, root_option)
    erase_parser.add_argument(
        "--changes", required=True, help="the change feed, as a Parquet file or folder"
    )
    erase_parser.add_argument(
        "--into",
        required=True,
        help="the folder of the new root, which must not exist yet",
    )


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Report the run inventory, and fail if a finished run no longer matches its manifest."""
    root = _root(spark, options)
    run_log = root.run_log()
    deliver(
        spark, options, {"runs": run_inventory(root.read(), run_log).orderBy("run")}
    )
    for run in finished_runs(run_log):
        log.info(
            "Run %s still holds its %d rows",
            run,
            control.verify_finished_run(root, run),
        )


def _diff(spark: SparkSession, options: Namespace) -> None:
    """List the orders that were added, removed or changed since the latest finished snapshot."""
    baseline = _root(spark, options).read_newest_finished()
    deliver(
        spark,
        options,
        {"differences": compare.diff(baseline, read_source_orders(spark, options))},
    )


def _trends(spark: SparkSession, options: Namespace) -> None:
    """Report status transitions, monthly revenue restatements and data drift between consecutive finished runs."""
    root = _root(spark, options)
    snapshots = root.read()
    runs = finished_runs(root.run_log())
    report_fns = (
        history.status_transitions,
        history.revenue_restatement,
        history.drift,
    )
    deliver(
        spark,
        options,
        {report_fn.__name__: report_fn(snapshots, runs) for report_fn in report_fns},
    )


def _schemas(spark: SparkSession, options: Namespace) -> None:
    """Log columns that were added, dropped or changed type between runs, and read all runs with a merged schema."""
    deliver(
        spark,
        options,
        {"all_runs": evolution.read_with_merged_schema(_root(spark, options))},
    )


def _history(spark: SparkSession, options: Namespace) -> None:
    """Update the history table, which stores one row per order version and persists after its source runs expire."""
    root = _root(spark, options)
    target = VersionedTable(Folder(spark, options.target))
    versions = history.update_history(
        target, root.read(), finished_runs(root.run_log())
    )
    log_reports(
        spark,
        {
            target.latest()
            .path: versions.groupBy("valid_from_run")
            .count()
            .orderBy("valid_from_run")
        },
    )


def _expired(spark: SparkSession, options: Namespace) -> None:
    """List the folders of expired, abandoned and replaced runs. Nothing is deleted."""
    root = _root(spark, options)
    for run in upkeep.expired_runs(
        root.runs(), finished_runs(root.run_log()), options.keep
    ):
        print(root.run_folder(run).path)
    for name in root.folder.names(REPLACED_PREFIX):
        print((root.folder / name).path)


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Copy all runs to a new root, excluding orders deleted at the source. The original root is left intact."""
    deleted = deleted_orders(spark.read.schema(CHANGE_SCHEMA).parquet(options.changes))
    new_root = upkeep.copy_excluding_orders(
        _root(spark, options), deleted, Folder(spark, options.into)
    )
    log_reports(
        spark,
        {
            new_root.folder.path: partition_totals(new_root.read()).orderBy(
                "run", "order_status"
            )
        },
    )


def _root(spark: SparkSession, options: Namespace) -> SnapshotRoot:
    return SnapshotRoot(Folder(spark, options.root))
