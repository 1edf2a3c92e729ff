"""Snapshot queries over the tables in a data directory. Queries that write use a new work folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from ordermill.reports.revenue import revenue_by_status
from ordermill.snapshots import compare, history, incremental, upkeep
from ordermill.snapshots.root import (
    SnapshotRoot,
    partition_totals,
    read_partitioned,
    run_inventory,
    write_by_status,
)
from ordermill.snapshots.runs import current_snapshot, finished_runs, run_stamp
from ordermill.sources.storage import work_folder
from ordermill.sources.tables import (
    EXTRACT_RUNS,
    ORDER_CHANGES,
    ORDER_SNAPSHOTS,
    SOURCE_ORDERS,
    SOURCE_READ_AT,
)
from ordermill.sources.versioned import VersionedTable

REPORT_AS_OF = datetime(2025, 12, 1, 4, tzinfo=UTC)


def parquet_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all orders to Parquet, partitioned by status to allow partition pruning, and read them back."""
    folder = work_folder(spark, "by-status")
    write_by_status(SOURCE_ORDERS.read(spark, data_dir), folder)
    return read_partitioned(folder)


def run_snapshots(
    spark: SparkSession, data_dir: str, started_at: datetime = SOURCE_READ_AT
) -> DataFrame:
    """Write a new run alongside the existing ones and return order count and revenue per run and status."""
    root = _root(spark, data_dir)
    root.write_run(SOURCE_ORDERS.read(spark, data_dir), run_stamp(started_at))
    return partition_totals(root.read())


def snapshot_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the whole output root and summarize each run, exposing interrupted and empty runs."""
    return run_inventory(
        _root(spark, data_dir).read(), EXTRACT_RUNS.read(spark, data_dir)
    )


def snapshot_as_of_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return revenue by status from the snapshot that was current at ``as_of``, ignoring partially written ones."""
    return revenue_by_status(_current(spark, data_dir, as_of), within=["run"]).drop(
        "avg_order_value"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the live table against its latest finished snapshot, by order and column."""
    return compare.diff(_current(spark, data_dir), SOURCE_ORDERS.read(spark, data_dir))


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest finished snapshot with the live table per order date, without a join."""
    return compare.reconcile(
        _current(spark, data_dir), SOURCE_ORDERS.read(spark, data_dir)
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the finished snapshots into a stored SCD Type 2 table with one row per order version."""
    table = VersionedTable(work_folder(spark, "order-history"))
    return history.update_history(table, *_snapshots_and_runs(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions between consecutive finished snapshots."""
    return history.status_transitions(*_snapshots_and_runs(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving orders, refunds and corrections changed monthly delivered revenue between runs."""
    return history.revenue_restatement(*_snapshots_and_runs(spark, data_dir))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in the monitored columns between extracts to detect upstream changes."""
    return history.drift(*_snapshots_and_runs(spark, data_dir))


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete old and abandoned runs, compact the rest, and report each run's totals before and after."""
    finished = finished_runs(EXTRACT_RUNS.read(spark, data_dir))
    return upkeep.apply_retention(_root(spark, data_dir), finished)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the latest finished snapshot from its high-water mark with a one-week look-back."""
    target = VersionedTable(work_folder(spark, "incremental"))
    return incremental.refresh(
        SOURCE_ORDERS.read(spark, data_dir), _current(spark, data_dir), target
    )


def look_back_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what an incremental extract would read and miss for look-back windows of up to a year."""
    return incremental.look_back_tradeoff(
        SOURCE_ORDERS.read(spark, data_dir), _current(spark, data_dir)
    )


def _root(spark: SparkSession, data_dir: str) -> SnapshotRoot:
    return SnapshotRoot.from_table(
        ORDER_SNAPSHOTS.read(spark, data_dir), work_folder(spark, "root") / "orders"
    )


def _current(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    return current_snapshot(
        ORDER_SNAPSHOTS.read(spark, data_dir), EXTRACT_RUNS.read(spark, data_dir), as_of
    )


def _snapshots_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    return ORDER_SNAPSHOTS.read(spark, data_dir), finished_runs(
        EXTRACT_RUNS.read(spark, data_dir)
    )
