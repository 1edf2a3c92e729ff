"""Daily row count checks that catch missing or duplicate loads, which a table-level count would hide."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    weekday,
    when,
)

from ordermill.reports.daily import fill_missing_days

BASELINE_WEEKS = 5
RELATIVE_TOLERANCE = 0.5
DEVIATION_THRESHOLD = 3


def daily_volume_check(
    orders: DataFrame,
    through: date,
    weeks: int = BASELINE_WEEKS,
    relative_tolerance: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Compare daily order counts with ``usual_orders``, the same-weekday median over the preceding ``weeks``.

    The date range extends at least to ``through``, because the latest days are the most likely to be missing.
    A day fails when its deviation exceeds both ``relative_tolerance`` and the random variation expected
    at that volume. ``usual_orders`` and ``passed`` are null until there is enough history for a baseline.
    """
    last_day = orders.sparkSession.range(1).select(
        lit(through).alias("order_date"), lit(0).alias("orders")
    )
    order_dates = orders.select("order_date", lit(1).alias("orders")).unionByName(
        last_day
    )
    daily_counts = fill_missing_days(
        order_dates.groupBy("order_date").agg(F.sum("orders").alias("orders")), "orders"
    )
    baseline_window = (
        Window.partitionBy(weekday("order_date"))
        .orderBy("order_date")
        .rowsBetween(-weeks, -1)
    )
    history = sort_array(collect_list("orders").over(baseline_window))
    with_baseline = daily_counts.withColumn(
        "usual_orders", when(size(history) == weeks, history[weeks // 2])
    )

    baseline = col("usual_orders")
    deviation = F.abs(col("orders") - baseline)
    tolerance = greatest(
        baseline * relative_tolerance, sqrt(baseline + 1) * DEVIATION_THRESHOLD
    )
    return with_baseline.withColumn("passed", deviation <= tolerance)
