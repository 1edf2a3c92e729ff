"""Forecast daily revenue from a linear trend and day-of-week seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    unix_date,
)

from ordermill.reports.daily import DAYS_PER_WEEK, revenue_calendar

FORECAST_DAYS = 28


def daily_revenue_forecast(
    orders: DataFrame, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` days after the end of the order history.

    Uses least squares with one intercept per weekday and a shared slope. The fit has a closed form: the slope
    is the pooled within-weekday slope, and each weekday's line passes through its own mean. Returns no rows
    if there are fewer than two weeks of history.
    """
    history = revenue_calendar(orders).select(
        unix_date("order_date").alias("day"),
        col("daily_revenue").cast("double").alias("revenue"),
    )
    weekday_stats = history.groupBy(pmod("day", lit(DAYS_PER_WEEK))).agg(
        count("*").alias("days"),
        F.max("day").alias("last_day"),
        avg("day").alias("mean_day"),
        avg("revenue").alias("mean_revenue"),
        regr_sxy("revenue", "day").alias("sxy"),
        regr_sxx("revenue", "day").alias("sxx"),
    )
    global_window = Window.partitionBy()
    fitted = weekday_stats.withColumns(
        {
            "history_days": F.sum("days").over(global_window),
            "history_end": F.max("last_day").over(global_window),
            "slope": try_divide(
                F.sum("sxy").over(global_window), F.sum("sxx").over(global_window)
            ),
        }
    )
    prediction = col("mean_revenue") + col("slope") * (col("day") - col("mean_day"))
    return (
        fitted.filter(col("history_days") >= 2 * DAYS_PER_WEEK)
        .withColumn(
            "day",
            explode(
                sequence(
                    "last_day", col("history_end") + horizon_days, lit(DAYS_PER_WEEK)
                )
            ),
        )
        .filter(col("day") > col("history_end"))
        .select(
            date_from_unix_date("day").alias("forecast_date"),
            prediction.alias("forecast_revenue"),
        )
        .orderBy("forecast_date")
    )
