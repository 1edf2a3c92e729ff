"""CLI commands for running streaming jobs and maintaining their output folders."""

from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from ordermill.changes.replica import Replica
from ordermill.cli.options import add_command
from ordermill.reports.display import log_reports
from ordermill.schema import ORDER_SCHEMA
from ordermill.sources.storage import Folder, empty_dataframe
from ordermill.sources.tables import read_parquet_stream
from ordermill.sources.versioned import VersionedTable
from ordermill.streaming.feed import (
    HourlyOrders,
    OrdersReplica,
    ShippingDelays,
    StatusRevenue,
)
from ordermill.streaming.job import StreamJob
from ordermill.streaming.landing import QualityMonitor, ValidatedExtract

JOBS_WITH_INITIAL_SNAPSHOT = {"replica": OrdersReplica, "status-revenue": StatusRevenue}
JOBS = {
    "validated-extract": ValidatedExtract,
    "quality-monitor": QualityMonitor,
    "hourly-orders": HourlyOrders,
    "shipping-delays": ShippingDelays,
    **JOBS_WITH_INITIAL_SNAPSHOT,
}


def add_commands(subparsers: Any) -> None:
    """Register the ``follow`` and ``superseded`` subcommands."""
    follow_parser = add_command(subparsers, "follow", _run_follow)
    follow_parser.add_argument("job", choices=list(JOBS))
    follow_parser.add_argument(
        "--input", required=True, help="the folder in which Parquet files arrive"
    )
    follow_parser.add_argument(
        "--folder",
        required=True,
        help="the job's result and checkpoint; reuse it to resume",
    )
    follow_parser.add_argument(
        "--opening", help="Parquet orders from before the first change (default: none)"
    )
    follow_parser.add_argument(
        "--interval",
        help="take a batch this often, as in '1 minute' (default: catch up and end)",
    )

    superseded_parser = add_command(subparsers, "superseded", _run_superseded)
    superseded_parser.add_argument(
        "--folder",
        required=True,
        help="the folder of a streaming job or of a merged table",
    )


def _run_follow(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from incoming files of staged orders or changes."""
    job = _create_stream_job(spark, options)
    stream = read_parquet_stream(spark, options.input, job.input_schema)
    if options.interval:
        job.start(stream, options.interval).awaitTermination()
    else:
        log_reports(spark, {options.job: job.catch_up(stream)})


def _run_superseded(spark: SparkSession, options: Namespace) -> None:
    """List table versions from earlier processes that readers no longer need. Nothing is deleted."""
    root = Folder(spark, options.folder)
    for folder in (root, *(root / name for name in root.names())):
        if (table := VersionedTable(folder)).exists():
            for path in (
                Replica(folder) if "full" in table.latest().facts else table
            ).superseded():
                print(path)


def _create_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    folder = Folder(spark, options.folder)
    if options.job not in JOBS_WITH_INITIAL_SNAPSHOT:
        return JOBS[options.job](folder)
    if options.opening is None:
        return JOBS[options.job](folder, empty_dataframe(spark, ORDER_SCHEMA))
    return JOBS[options.job](
        folder, spark.read.schema(ORDER_SCHEMA).parquet(options.opening)
    )
