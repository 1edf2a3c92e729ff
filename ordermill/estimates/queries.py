"""Estimation query entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.estimates import sample
from ordermill.sources.tables import SOURCE_ORDERS


def stratified_order_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic 10% sample of orders stratified by status, with weights, for testing reports cheaply."""
    return sample.stratified_sample(SOURCE_ORDERS.read(spark, data_dir), seed=seed)
