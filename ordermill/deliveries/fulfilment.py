"""Shipping and delivery lead times for new orders, derived from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, min_by, when

from ordermill.functions.times import MICROS_PER_HOUR, micros_between, utc_day
from ordermill.operators.skew import Lookup
from ordermill.schema import LOST_STATUSES, REVENUE_STATUSES


def fulfilment_times(changes: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Return new, shipped, delivered and lost order counts and average lead times in hours per UTC placement date.

    An order is new if its first change is an insert and it is not in ``existing_orders``, which excludes
    deleted and reinserted orders. Each milestone is the earliest matching change at or after placement, so
    duplicate and out-of-order events do not affect the result. A delivered order also counts as shipped.
    """
    status = col("order_status")

    def first_change_at(condition: Column) -> Column:
        return F.min(
            when(condition & (col("changed_at") >= col("placed_at")), col("changed_at"))
        )

    def avg_hours_to(milestone_col: str) -> Column:
        return avg(micros_between("placed_at", milestone_col)) / MICROS_PER_HOUR

    placed_at = min_by(
        when(col("op") == "insert", col("changed_at")), "change_id"
    ).alias("placed_at")
    placed_orders = (
        changes.groupBy("order_id").agg(placed_at).filter(isnotnull("placed_at"))
    )
    new_order_changes = Lookup(
        placed_orders.join(existing_orders, "order_id", "left_anti"), ["order_id"]
    ).join(changes)
    milestones = new_order_changes.groupBy("order_id", "placed_at").agg(
        first_change_at(status.isin(*REVENUE_STATUSES)).alias("shipped_at"),
        first_change_at(status == "delivered").alias("delivered_at"),
        first_change_at(status.isin(*LOST_STATUSES)).alias("lost_at"),
    )
    return milestones.groupBy(utc_day("placed_at").alias("placed_date")).agg(
        count("*").alias("orders"),
        count("shipped_at").alias("shipped"),
        count("delivered_at").alias("delivered"),
        count("lost_at").alias("lost"),
        avg_hours_to("shipped_at").alias("avg_hours_to_ship"),
        avg_hours_to("delivered_at").alias("avg_hours_to_deliver"),
    )
