"""Job entry points. Each reads its tables from a data directory and writes to a new work folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.loading.table import WORK_NAMESPACE, OrdersTable
from ordermill.plans.extract import extract, restart
from ordermill.plans.report import publish_reports, combine_key_metrics
from ordermill.plans.restore import restore
from ordermill.plans.run_book import load_extract_report, run_seeded_pipeline
from ordermill.plans.seed import DEFAULT_ORDERS, create_and_seed
from ordermill.schema import ORDER_COLUMNS
from ordermill.snapshots.root import SnapshotRoot, partition_totals
from ordermill.snapshots.runs import finished_runs, run_stamp
from ordermill.sources.storage import work_folder
from ordermill.sources.tables import (
    EXTRACT_RUNS,
    ORDER_INSERTS,
    ORDER_SNAPSHOTS,
    SOURCE_ORDERS,
    SOURCE_READ_AT,
    STAGED_ORDERS,
)

SEEDED_AS_OF = SOURCE_READ_AT.date()


def extract_job(
    spark: SparkSession, data_dir: str, started_at: datetime = SOURCE_READ_AT
) -> DataFrame:
    """Extract the orders table and return the source count, written count and written revenue per status."""
    root = SnapshotRoot(work_folder(spark, "extract"))
    result = extract(SOURCE_ORDERS.read(spark, data_dir), root, run_stamp(started_at))
    return result.by_status().select(
        lit(result.run_id).alias("run_id"),
        "*",
        lit(result.quality_ok).alias("quality_ok"),
    )


def extract_failed_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unconstrained staging table. Failed checks flag the run, but every row is still written."""
    staged_df = STAGED_ORDERS.read(spark, data_dir).select(*ORDER_COLUMNS)
    result = extract(
        staged_df, SnapshotRoot(work_folder(spark, "extract"), staged_df.schema)
    )
    quality_columns = {
        "failed_checks": lit(len(result.failed_checks)),
        "quality_ok": lit(result.quality_ok),
    }
    return result.by_status().drop("source_count").withColumns(quality_columns)


def extract_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the latest unfinished extract and return totals for every run and status partition."""
    root = SnapshotRoot.from_table(
        ORDER_SNAPSHOTS.read(spark, data_dir), work_folder(spark, "root") / "orders"
    )
    result = restart(
        SOURCE_ORDERS.read(spark, data_dir), root, EXTRACT_RUNS.read(spark, data_dir)
    )
    is_restarted = col("run") == result.run_id if result else lit(False)
    return partition_totals(root.read()).withColumn("redone", is_restarted)


def sql_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six numbered reports and return their key metrics, one row per report and label."""
    return combine_key_metrics(
        publish_reports(
            SOURCE_ORDERS.read(spark, data_dir), work_folder(spark, "reports")
        )
    )


def create_and_seed_job(
    spark: SparkSession, data_dir: str, seed: int = 0, as_of: date = SEEDED_AS_OF
) -> DataFrame:
    """Create a synthetic orders table with the source's row count, for testing jobs without real data."""
    row_count = SOURCE_ORDERS.read(spark, data_dir).count()
    table_name = f"{WORK_NAMESPACE}.seeded_orders"
    return create_and_seed(
        work_folder(spark, "tables"), table_name, row_count, seed, as_of
    )


def load_extract_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the insert batches, extract the loaded table, and report revenue from the snapshot."""
    table = OrdersTable.recreate(
        work_folder(spark, "tables"), f"{WORK_NAMESPACE}.run_book_orders"
    )
    root = SnapshotRoot(work_folder(spark, "extract"))
    return load_extract_report(
        ORDER_INSERTS.read(spark, data_dir), table, root, table.home
    )


def seed_extract_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seed, extract and report twice with the same table name, returning order count and revenue per stage."""
    row_counts = DEFAULT_ORDERS, SOURCE_ORDERS.read(spark, data_dir).count()
    return run_seeded_pipeline(
        work_folder(spark, "rehearsal"),
        f"{WORK_NAMESPACE}.rehearsed_orders",
        row_counts,
        SOURCE_READ_AT,
    )


def snapshot_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the orders table from the latest finished snapshot and return it with the run ID and next order ID."""
    root = SnapshotRoot.from_table(
        ORDER_SNAPSHOTS.read(spark, data_dir), work_folder(spark, "root") / "orders"
    )
    table = OrdersTable.recreate(
        work_folder(spark, "tables"), f"{WORK_NAMESPACE}.restored_orders"
    )
    run_id = restore(root, finished_runs(EXTRACT_RUNS.read(spark, data_dir)), table)
    metadata = {
        "restored_run": lit(run_id).cast("string"),
        "next_order_id": lit(table.next_key()).cast("long"),
    }
    return table.read().withColumns(metadata)
