"""Report job: build six numbered reports from the ``orders`` view.

The orders are scanned twice: once for the product documents, and once to build a digest for the other reports.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.products.sales import category_breakdown
from ordermill.reports import daily, figures, revenue, summary
from ordermill.reports.display import in_report_order, log_reports, store_reports
from ordermill.schema import TOTAL_TYPE
from ordermill.session import run_concurrently
from ordermill.sources import catalog
from ordermill.sources.storage import Folder, materialize

Report = Callable[[DataFrame], DataFrame]

# Each name starts with the report's number; the first report has two parts.
ORDER_REPORTS: dict[str, Report] = {
    "1_columns": catalog.describe,
    "4_category_breakdown": category_breakdown,
}
DIGEST_REPORTS: dict[str, Report] = {
    "1_row_count": summary.row_count,
    "2_revenue_by_status": revenue.revenue_by_status,
    "3_monthly_rated_trend": revenue.monthly_rated_trend,
    "5_repeat_vs_new": revenue.repeat_vs_new,
    "6_running_revenue": daily.running_revenue,
}


def publish_reports(orders: DataFrame, folder: Folder) -> dict[str, DataFrame]:
    """Register ``orders`` as a temp view, write each report as a new table in ``folder``, then log and return them."""
    spark = orders.sparkSession
    view = catalog.register_temp_view(orders)

    def build_and_store(
        builders: Mapping[str, Report], df: DataFrame
    ) -> dict[str, DataFrame]:
        return store_reports(
            {name: builder(df) for name, builder in builders.items()}, folder
        )

    order_reports, digest_reports = run_concurrently(
        spark,
        lambda: build_and_store(ORDER_REPORTS, view),
        lambda: build_and_store(
            DIGEST_REPORTS, materialize(figures.digest(view), "digest")
        ),
    )
    reports = dict(sorted((order_reports | digest_reports).items()))
    log_reports(
        spark, {name: in_report_order(report) for name, report in reports.items()}
    )
    return reports


def combine_key_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the label, order count and amount from every row of the six reports into one DataFrame."""
    null_col = lit(None)
    columns_by_report = {
        "1_row_count": (lit("total"), col("total_rows"), null_col),
        "2_revenue_by_status": (
            col("order_status"),
            col("order_count"),
            col("total_revenue"),
        ),
        "3_monthly_rated_trend": (col("month"), col("orders"), col("revenue")),
        "4_category_breakdown": (col("category"), col("orders"), col("revenue")),
        "5_repeat_vs_new": (col("customer_type"), col("orders"), col("avg_spend")),
        "6_running_revenue": (col("order_date"), null_col, col("running_total")),
    }
    metric_dfs = (
        reports[name].select(
            lit(report_number).alias("report"),
            label.cast("string").alias("label"),
            order_count.cast("long").alias("orders"),
            amount.cast(TOTAL_TYPE).alias("amount"),
        )
        for report_number, (name, (label, order_count, amount)) in enumerate(
            columns_by_report.items(), start=1
        )
    )
    return reduce(DataFrame.unionByName, metric_dfs)
