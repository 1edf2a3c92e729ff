"""Delivery query entry points that read their input tables from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.deliveries import areas, fulfilment, shipping
from ordermill.sources.tables import ORDER_CHANGES, SOURCE_ORDERS, SOURCE_READ_AT


def overdue_deliveries(
    spark: SparkSession, data_dir: str, now: datetime = SOURCE_READ_AT
) -> DataFrame:
    """Each open order's due time, and whether it had passed when the table was read."""
    return shipping.overdue_deliveries(SOURCE_ORDERS.read(spark, data_dir), now)


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipped, delivered and lost counts and average lead times for each day's new orders."""
    return fulfilment.fulfilment_times(
        ORDER_CHANGES.read(spark, data_dir), SOURCE_ORDERS.read(spark, data_dir)
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and customer counts by the state and postcode parsed from the free-text address."""
    return shipping.revenue_by_region(SOURCE_ORDERS.read(spark, data_dir))


def delivery_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous high-density delivery areas of any shape, as candidates for dedicated delivery routes."""
    return areas.find_hotspots(SOURCE_ORDERS.read(spark, data_dir))


def delivery_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deliveries into eight compact zones whose centroids are candidate depot locations."""
    return areas.assign_zones(SOURCE_ORDERS.read(spark, data_dir))
