"""Setup job: create an orders table and seed it with synthetic data."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from ordermill.loading.defaults import LineIdRange
from ordermill.loading.generate import generate_orders
from ordermill.loading.table import DEFAULT_NAME, OrdersTable
from ordermill.reports import summary
from ordermill.reports.display import log_reports
from ordermill.session import preferring
from ordermill.sources.storage import Folder

DEFAULT_ORDERS = 1_000

# Whole-stage codegen fuses an order's random expressions into one method that exceeds the JVM's 8,000-byte JIT limit.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def create_and_seed(
    base_dir: Folder,
    name: str = DEFAULT_NAME,
    count: int = DEFAULT_ORDERS,
    seed: int = 0,
    as_of: date | None = None,
) -> DataFrame:
    """Recreate the table, insert ``count`` orders dated up to ``as_of`` (default: today), and log a summary."""
    table = OrdersTable(base_dir, name)
    with preferring(base_dir.spark, _CODEGEN_SETTINGS):
        generated_df = generate_orders(
            base_dir.spark, count, as_of or datetime.now(UTC).date(), seed
        )
        table.fill(generated_df, seed, LineIdRange(1, count, count))
    orders = table.read()
    reports = {
        "table_profile": summary.table_profile(orders),
        "status_counts": summary.status_counts(orders),
    }
    log_reports(base_dir.spark, reports)
    return orders
