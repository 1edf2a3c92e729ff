"""Derive due times from delivery windows and regions from shipping addresses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    split,
    upper,
)

from ordermill.functions.numbers import is_revenue
from ordermill.functions.times import add_interval
from ordermill.schema import OPEN_STATUSES

# Matches the state and postcode at the end of an address, e.g. ", NSW 2000".
_REGION_PATTERN = r", ([A-Za-z]{2,3} [0-9]{4}) *\z"


def overdue_deliveries(orders: DataFrame, now: datetime) -> DataFrame:
    """Each open order's due time and whether that has passed; both null where the window is unreadable."""
    return (
        orders.filter(col("order_status").isin(*OPEN_STATUSES))
        .select(
            "order_id",
            "order_status",
            add_interval("created_at", "delivery_window").alias("due_at"),
        )
        .withColumn("overdue", col("due_at") < now)
    )


def revenue_by_region(orders: DataFrame) -> DataFrame:
    """Aggregate earned revenue and customer counts by state and postcode. Unparseable addresses form one null group."""
    region = upper(regexp_extract("shipping_address", _REGION_PATTERN, 1))
    region_totals = (
        orders.filter(is_revenue())
        .groupBy(region.alias("region"))
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_name").alias("customers"),
            F.sum("order_amount").alias("revenue"),
        )
    )
    parts = split(nullif("region", lit("")), " ")
    return region_totals.select(
        parts[0].alias("state"),
        parts[1].alias("postcode"),
        "orders",
        "customers",
        "revenue",
    )
