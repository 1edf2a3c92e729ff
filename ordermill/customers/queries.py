"""Customer query entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.customers import activity, identity, segments
from ordermill.sources.storage import materialize
from ordermill.sources.tables import SOURCE_ORDERS


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a customer table with order date range, revenue, longest gap between orders and latest address."""
    return materialize(
        activity.customer_lifetime(SOURCE_ORDERS.read(spark, data_dir)), "customers"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of new customers."""
    return activity.cohort_retention(SOURCE_ORDERS.read(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names linked by shared shipping addresses, as a substitute for the missing customer key."""
    return identity.build_identity_groups(SOURCE_ORDERS.read(spark, data_dir))


def customer_record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name and address variant to a person, so that customer counts can be deduplicated."""
    return identity.match_people(SOURCE_ORDERS.read(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five recency, frequency and monetary value (RFM) segments for targeting."""
    return segments.segment_customers(SOURCE_ORDERS.read(spark, data_dir))
