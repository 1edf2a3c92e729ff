"""Sales by product category and SKU."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnotnull, row_number

from ordermill.functions.documents import extract_json_fields, parse_int
from ordermill.functions.numbers import is_revenue
from ordermill.products.documents import DOCUMENT_COLUMN

TOP_SKUS = 10


def category_breakdown(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and average quantity per category, sorted by descending revenue.

    Orders without a document are excluded. Documents without a category are grouped under null.
    """
    return (
        orders.filter(isnotnull(DOCUMENT_COLUMN))
        .select(
            "order_amount", extract_json_fields(DOCUMENT_COLUMN, "category", "quantity")
        )
        .withColumn("quantity", parse_int("quantity"))
        .groupBy("category")
        .agg(
            count("*").alias("orders"),
            F.sum("order_amount").alias("revenue"),
            F.round(avg("quantity"), 2).alias("avg_qty"),
        )
        .orderBy(desc("revenue"), "category")
    )


def top_skus_per_category(orders: DataFrame, top_n: int = TOP_SKUS) -> DataFrame:
    """Return the ``top_n`` SKUs per category by earned revenue, breaking ties by ascending SKU.

    Spark applies the rank limit within each task before the shuffle, so a large category is never
    sorted in a single task.
    """
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "sku")
    return (
        orders.filter(is_revenue())
        .select("order_amount", extract_json_fields(DOCUMENT_COLUMN, "category", "sku"))
        .filter(isnotnull("sku"))
        .groupBy("category", "sku")
        .agg(count("*").alias("orders"), F.sum("order_amount").alias("revenue"))
        .select(
            "category",
            row_number().over(rank_window).alias("position"),
            "sku",
            "orders",
            "revenue",
        )
        .filter(col("position") <= top_n)
    )
