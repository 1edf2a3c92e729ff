"""End-to-end pipelines that populate the orders table, extract it and build reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit, zeroifnull

from ordermill.functions.numbers import total
from ordermill.loading.table import OrdersTable
from ordermill.plans.extract import extract
from ordermill.plans.report import publish_reports
from ordermill.plans.seed import create_and_seed
from ordermill.reports.display import store_and_log
from ordermill.snapshots.root import SnapshotRoot
from ordermill.snapshots.runs import run_stamp
from ordermill.sources.storage import Folder


def load_extract_report(
    inserts: DataFrame, table: OrdersTable, root: SnapshotRoot, reports_dir: Folder
) -> DataFrame:
    """Load and extract the table, returning order, revenue and customer metrics per status with ``quality_ok``.

    Batch rejection reasons are written to ``reports_dir`` before the extract starts.
    """
    store_and_log({"refusals": table.load_batches(inserts).refusals}, reports_dir)
    result = extract(table.read(), root)
    return result.snapshot.groupBy("order_status").agg(
        count("*").alias("order_count"),
        F.sum("order_amount").alias("total_revenue"),
        count_distinct("customer_name").alias("unique_customers"),
        count_if("is_repeat_customer").alias("repeat_orders"),
        lit(result.quality_ok).alias("quality_ok"),
    )


def run_seeded_pipeline(
    base_dir: Folder, table_name: str, sizes: Sequence[int], started_at: datetime
) -> DataFrame:
    """Seed, extract and report once per size, sharing only ``base_dir`` and ``table_name`` between steps.

    Returns the order count and revenue of the table, view, snapshot and report for each pass.
    """
    root = SnapshotRoot(base_dir / "snapshots")
    metric_dfs = []

    def record_metrics(
        pass_no: int, stage: str, df: DataFrame, order_count: Column, revenue_col: str
    ) -> None:
        totals_df = df.agg(
            zeroifnull(order_count).alias("orders"), total(revenue_col).alias("revenue")
        )
        metric_dfs.append(
            totals_df.select(
                lit(pass_no).alias("pass_no"), lit(stage).alias("stage"), "*"
            )
        )

    for pass_no, size in enumerate(sizes, start=1):
        seeded_df = create_and_seed(
            base_dir, table_name, size, seed=pass_no, as_of=started_at.date()
        )
        extract(
            OrdersTable(base_dir, table_name).read(),
            root,
            run_stamp(started_at + timedelta(seconds=pass_no)),
        )
        record_metrics(pass_no, "seed", seeded_df, count("*"), "order_amount")
        record_metrics(
            pass_no,
            "view",
            base_dir.spark.sql("SELECT order_amount FROM orders"),
            count("*"),
            "order_amount",
        )
        reports = publish_reports(
            OrdersTable(base_dir, table_name).read(), base_dir / f"reports-{pass_no}"
        )
        record_metrics(
            pass_no,
            "report",
            reports["2_revenue_by_status"],
            F.sum("order_count"),
            "total_revenue",
        )
    for pass_no, run_id in enumerate(root.runs(), start=1):
        record_metrics(
            pass_no, "snapshot", root.read_run(run_id), count("*"), "order_amount"
        )
    return reduce(DataFrame.unionByName, metric_dfs)
