"""Entry points that run the load jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.loading.defaults import (
    get_max_order_id,
    with_defaults,
    with_surrogate_keys,
)
from ordermill.loading.table import WORK_NAMESPACE, OrdersTable, refusals
from ordermill.reports.display import store_and_log
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources.storage import work_folder
from ordermill.sources.tables import ORDER_INSERTS, SOURCE_ORDERS


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert lines with defaults, UUIDs and surrogate keys that continue from the existing orders."""
    lines = with_defaults(ORDER_INSERTS.read(spark, data_dir))
    keyed = with_surrogate_keys(
        lines, after=get_max_order_id(SOURCE_ORDERS.read(spark, data_dir))
    )
    return keyed.select("line_id", *ORDER_COLUMNS)


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new orders table and return each batch's outcome. Rejection reasons are written next to the table."""
    base_dir = work_folder(spark, "tables")
    table = OrdersTable.recreate(base_dir, f"{WORK_NAMESPACE}.loaded_orders")
    report = table.load_batches(ORDER_INSERTS.read(spark, data_dir))
    store_and_log({"refusals": report.refusals}, base_dir)
    return report.batches


def load_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the insert batches without loading them, and return the failing row count per violated rule."""
    return refusals(ORDER_INSERTS.read(spark, data_dir))
