"""Daily revenue reports.

Orders are first aggregated to one row per day, so the unpartitioned windows below process only a
few hundred rows per year of history, regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from ordermill.functions.numbers import is_revenue
from ordermill.reports import figures
from ordermill.schema import REVENUE_STATUSES

RUNNING_DAYS = 20
DAYS_PER_WEEK = 7
YEAR_OVER_YEAR_LAG_DAYS = 52 * DAYS_PER_WEEK


def daily_revenue(
    orders: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    """Sum revenue by date for orders in one of ``statuses``."""
    revenue_orders = orders.filter(is_revenue(statuses))
    return revenue_orders.groupBy("order_date").agg(
        figures.revenue(orders).alias("daily_revenue")
    )


def with_running_total(days: DataFrame) -> DataFrame:
    """Add the cumulative sum of ``daily_revenue``, ordered by date."""
    cumulative_window = _date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = (
        F.sum("daily_revenue")
        .over(cumulative_window)
        .cast(days.schema["daily_revenue"].dataType)
    )
    return days.withColumn("running_total", running_total)


def running_revenue(
    orders: DataFrame,
    statuses: Sequence[str] = REVENUE_STATUSES,
    days: int = RUNNING_DAYS,
) -> DataFrame:
    """Return the latest dates with revenue, newest first, with running totals over the full history."""
    return (
        with_running_total(daily_revenue(orders, statuses))
        .orderBy(desc("order_date"))
        .limit(days)
    )


def fill_missing_days(days: DataFrame, value_column: str) -> DataFrame:
    """Return ``order_date`` and ``value_column``, zero-filling gaps between the first and last date."""
    days_to_next = coalesce(
        datediff(lead("order_date").over(_date_window()), "order_date"), lit(1)
    )
    return (
        days.withColumn("days_to_next", days_to_next)
        .withColumn("offset", explode(sequence(lit(0), col("days_to_next") - 1)))
        .select(
            date_add("order_date", "offset").alias("order_date"),
            when(col("offset") == 0, col(value_column))
            .otherwise(0)
            .alias(value_column),
        )
    )


def revenue_calendar(
    orders: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    """Return :func:`daily_revenue`, zero-filling gaps between the first and last date."""
    return fill_missing_days(daily_revenue(orders, statuses), "daily_revenue")


def revenue_moving_average(orders: DataFrame) -> DataFrame:
    """Return zero-filled daily revenue with its 7-day moving average and the revenue 52 weeks earlier."""
    week_window = _date_window().rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    moving_average = (
        F.sum("daily_revenue").over(week_window).cast("double") / DAYS_PER_WEEK
    )
    return revenue_calendar(orders).withColumns(
        {
            "avg_7_days": when(
                count("*").over(week_window) == DAYS_PER_WEEK, moving_average
            ),
            "year_ago_revenue": lag("daily_revenue", YEAR_OVER_YEAR_LAG_DAYS).over(
                _date_window()
            ),
        }
    )


def _date_window() -> WindowSpec:
    return Window.orderBy("order_date")
