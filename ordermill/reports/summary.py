"""Summary statistics for the orders table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    zeroifnull,
)

from ordermill.reports import figures


def row_count(orders: DataFrame) -> DataFrame:
    """Return the order count as a single-row DataFrame."""
    return orders.agg(zeroifnull(figures.order_count(orders)).alias("total_rows"))


def table_summary(orders: DataFrame) -> DataFrame:
    """Return the order count, exact distinct count of customer names, mean amount and order date range."""
    return orders.agg(*_summary_metrics(orders))


def table_profile(orders: DataFrame) -> DataFrame:
    """Return :func:`table_summary` plus counts of null ratings, repeat customer orders and null promo arrays."""
    return orders.agg(
        *_summary_metrics(orders),
        count_if(isnull("customer_rating")).alias("null_ratings"),
        count_if("is_repeat_customer").alias("repeat_customers"),
        count_if(isnull("promo_codes")).alias("no_promo"),
    )


def status_counts(orders: DataFrame) -> DataFrame:
    """Count orders per status, most frequent first."""
    counts = orders.groupBy("order_status").agg(
        figures.order_count(orders).alias("count")
    )
    return counts.orderBy(desc("count"), "order_status")


def _summary_metrics(orders: DataFrame) -> list[Column]:
    return [
        count("*").alias("total_rows"),
        count_distinct("customer_name").alias("unique_customers"),
        figures.mean_amount(orders).alias("avg_order_amount"),
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
    ]
