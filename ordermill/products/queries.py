"""Product query entry points. Each reads its tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.products import documents, sales
from ordermill.sources.storage import materialize
from ordermill.sources.tables import SOURCE_ORDERS

FRAGILE_GIFTS = '{"is_fragile": true, "tags": ["gift"]}'


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average quantity per product category, directly from the JSON documents."""
    return sales.category_breakdown(SOURCE_ORDERS.read(spark, data_dir))


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs per category by earned revenue, for inventory planning."""
    return sales.top_skus_per_category(SOURCE_ORDERS.read(spark, data_dir))


def product_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every order's product document and materialize the result as a typed table for analysts."""
    return materialize(
        documents.flatten(SOURCE_ORDERS.read(spark, data_dir)), "products"
    )


def product_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types found in the product documents, with the date range of each."""
    return documents.profile_document_schema(SOURCE_ORDERS.read(spark, data_dir))


def product_containment_search(
    spark: SparkSession, data_dir: str, pattern: str = FRAGILE_GIFTS
) -> DataFrame:
    """Return the orders whose product document contains a JSON pattern (fragile gifts by default)."""
    matched_df = documents.filter_by_json_pattern(
        SOURCE_ORDERS.read(spark, data_dir), pattern
    )
    return matched_df.select("order_id", "order_date", "order_status", "order_amount")
