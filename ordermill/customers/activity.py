"""Customer lifetime metrics and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    get,
    max_by,
    months_between,
    sort_array,
    struct,
    transform,
)

from ordermill.functions.numbers import revenue_amount, total
from ordermill.functions.times import month_label, order_month


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, earned revenue, first and last order dates, longest gap and latest address.

    Uses a single aggregation. Each customer's set of distinct dates is bounded by the date range and is
    partially aggregated within each task, so high-volume customers do not cause skew.
    """
    order_dates = col("days")
    gap_days = transform(
        order_dates, lambda day, index: datediff(day, get(order_dates, index - 1))
    )
    return (
        orders.groupBy("customer_name")
        .agg(
            count("*").alias("orders"),
            total(revenue_amount()).alias("revenue"),
            sort_array(collect_set("order_date")).alias("days"),
            max_by("shipping_address", struct("created_at", "order_id")).alias(
                "latest_address"
            ),
        )
        .select(
            "customer_name",
            "orders",
            "revenue",
            array_min(order_dates).alias("first_order"),
            array_max(order_dates).alias("last_order"),
            array_max(gap_days).alias("longest_gap_days"),
            "latest_address",
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly active customers, revenue and retention for each cohort, defined by first order month.

    Orders are pre-aggregated to one row per customer and month, which bounds the partition size of both windows.
    """
    monthly_spend = orders.groupBy("customer_name", order_month().alias("month")).agg(
        F.sum("order_amount").alias("spend")
    )
    cohorts = (
        monthly_spend.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_name"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("spend").alias("revenue"))
        # Every customer is active in their cohort's first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.select(
        month_label("cohort").alias("cohort"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        "revenue",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )
