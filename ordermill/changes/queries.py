"""Merge and change feed audit queries over a data folder's tables. Queries that write use a new work folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.changes import audit, commits, timeline, totals
from ordermill.sources.storage import materialize, work_folder
from ordermill.sources.tables import (
    CHANGE_COMMITS,
    ORDER_CHANGES,
    SOURCE_ORDERS,
    STAGED_ORDERS,
)
from ordermill.sources.versioned import VersionedTable

MERGE_UNTIL = datetime(2026, 4, 15, tzinfo=UTC)


def daily_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored daily revenue before and after applying the change feed, with running totals."""
    daily_totals = totals.daily_totals(work_folder(spark, "daily-revenue"))
    daily_totals.start_from(SOURCE_ORDERS.read(spark, data_dir))
    return totals.refresh_daily_revenue(
        daily_totals, ORDER_CHANGES.read(spark, data_dir)
    )


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the order history (SCD Type 2), with one row per order version and its validity interval."""
    history = timeline.order_timeline(
        SOURCE_ORDERS.read(spark, data_dir), ORDER_CHANGES.read(spark, data_dir)
    )
    return materialize(history, "order-timeline")


def change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes by effect to detect missing changes, no-op writes and unexpected status transitions."""
    return timeline.summarize_change_effects(
        SOURCE_ORDERS.read(spark, data_dir), ORDER_CHANGES.read(spark, data_dir)
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and out-of-order changes per day to help choose safe lookback windows."""
    return audit.audit_change_feed(ORDER_CHANGES.read(spark, data_dir))


def polling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many changes id-based polling would miss due to long transactions, and the lookback required."""
    return commits.compute_polling_losses(CHANGE_COMMITS.read(spark, data_dir))
