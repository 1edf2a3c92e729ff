"""Named queries that run reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.reports import cube, daily, revenue, summary
from ordermill.sources import catalog
from ordermill.sources.storage import materialize
from ordermill.sources.tables import SOURCE_ORDERS

OPEN_ORDERS_STATEMENT = """
    SELECT customer_name, order_status,
           count(*) AS orders, sum(order_amount) AS open_amount, min(order_date) AS oldest_order
    FROM orders
    WHERE order_status IN ('pending', 'processing') AND order_date BETWEEN DATE '2025-09-16' AND DATE '2026-03-15'
    GROUP BY customer_name, order_status
"""


def sql_over_view(
    spark: SparkSession,
    data_dir: str,
    statement: str = OPEN_ORDERS_STATEMENT,
    view: str = catalog.ORDERS_VIEW,
) -> DataFrame:
    """Run SQL on the orders registered as ``view``; by default, summarize recent unshipped orders per customer."""
    return catalog.run_sql(SOURCE_ORDERS.read(spark, data_dir), statement, view)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table's actual columns and types, for comparison with the expected schema."""
    return catalog.describe(spark.read.parquet(SOURCE_ORDERS.path(data_dir)))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders as a basic completeness check."""
    return summary.row_count(SOURCE_ORDERS.read(spark, data_dir))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, customer count, mean amount and date range reported with every extract."""
    return summary.table_summary(SOURCE_ORDERS.read(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table summary plus unrated, repeat and no-promo order counts, to validate a newly loaded table."""
    return summary.table_profile(SOURCE_ORDERS.read(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, most frequent first, to show backlogs in the order lifecycle."""
    return summary.status_counts(SOURCE_ORDERS.read(spark, data_dir))


def status_revenue_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, mean order value and mean rating per status, as reported with every extract."""
    return revenue.status_revenue_rating(SOURCE_ORDERS.read(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and the order amount range per status, showing how much is earned, open or lost."""
    return revenue.revenue_by_status(SOURCE_ORDERS.read(spark, data_dir))


def monthly_delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of delivered orders by month over the full history."""
    return revenue.monthly_delivered_revenue(SOURCE_ORDERS.read(spark, data_dir))


def monthly_rated_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and mean rating of delivered, rated orders for the latest 12 months."""
    return revenue.monthly_rated_trend(SOURCE_ORDERS.read(spark, data_dir))


def repeat_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and mean spend by the stored repeat flag, to show whether repeat customers spend more."""
    return revenue.repeat_spend(SOURCE_ORDERS.read(spark, data_dir))


def repeat_vs_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend, rating and promo usage between repeat and new customers."""
    return revenue.repeat_vs_new(SOURCE_ORDERS.read(spark, data_dir))


def promo_code_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, multi-code orders and revenue per promo code, to measure campaign performance."""
    return revenue.promo_code_revenue(SOURCE_ORDERS.read(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue from shipped and delivered orders, the input to running totals and forecasts."""
    return daily.daily_revenue(SOURCE_ORDERS.read(spark, data_dir))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue over the full history and return the latest 20 dates."""
    return daily.running_revenue(SOURCE_ORDERS.read(spark, data_dir))


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily revenue with its 7-day moving average and the revenue 52 weeks earlier."""
    return daily.revenue_moving_average(SOURCE_ORDERS.read(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the revenue cube by month, status and category, so dashboards can avoid scanning orders."""
    return materialize(
        cube.revenue_cube(SOURCE_ORDERS.read(spark, data_dir)), "revenue-cube"
    )
