"""Queries that run each streaming job over all available input in a data directory, writing to a new work folder."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.storage import work_folder
from ordermill.sources.tables import ORDER_CHANGES, SOURCE_ORDERS, STAGED_ORDERS
from ordermill.streaming.feed import (
    HourlyOrders,
    OrdersReplica,
    ShippingDelays,
    StatusRevenue,
)
from ordermill.streaming.landing import QualityMonitor, ValidatedExtract


def stream_validated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated staged row with its destination: accepted or quarantine."""
    routed = ValidatedExtract(work_folder(spark, "validated")).catch_up(
        STAGED_ORDERS.stream(spark, data_dir)
    )
    return routed.select(
        "stage_id", "destination", "order_id", "order_status", "order_amount"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for staged orders, with a pass/fail result per arrival date."""
    return QualityMonitor(work_folder(spark, "monitor")).catch_up(
        STAGED_ORDERS.stream(spark, data_dir)
    )


def stream_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream to a replica of the orders table and return the replica."""
    job = OrdersReplica(
        work_folder(spark, "replica"), SOURCE_ORDERS.read(spark, data_dir)
    )
    return job.catch_up(ORDER_CHANGES.stream(spark, data_dir))


def stream_status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per status, updated incrementally from the change stream."""
    job = StatusRevenue(
        work_folder(spark, "status-revenue"), SOURCE_ORDERS.read(spark, data_dir)
    )
    return job.catch_up(ORDER_CHANGES.stream(spark, data_dir))


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new order count and revenue per event-time hour, handling late and duplicate events."""
    return HourlyOrders(work_folder(spark, "hourly")).catch_up(
        ORDER_CHANGES.stream(spark, data_dir)
    )


def stream_shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new orders that were still unshipped after three days, accounting for late-arriving changes."""
    return ShippingDelays(work_folder(spark, "delays")).catch_up(
        ORDER_CHANGES.stream(spark, data_dir)
    )
