"""Revenue by status, month, customer type and promo code.

All reports except the promo code report also accept the pre-aggregated digest from :mod:`ordermill.reports.figures`.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    isnotnull,
    month,
    size,
    transform,
    translate,
    trim,
    when,
    year,
)

from ordermill.functions.numbers import revenue_amount, total
from ordermill.functions.times import month_label, order_month
from ordermill.reports import figures

TREND_MONTHS = 12


def revenue_by_status(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return revenue and the amount range grouped by status and any ``within`` columns, highest revenue first."""
    min_max_aggs = figures.min_amount(orders).alias("min_order"), figures.max_amount(
        orders
    ).alias("max_order")
    return _aggregate_by_status(orders, *min_max_aggs, within=within)


def status_revenue_rating(orders: DataFrame) -> DataFrame:
    """Return revenue and mean rating per status, highest revenue first. Revenue includes unrated orders."""
    return _aggregate_by_status(orders, figures.mean_rating(orders).alias("avg_rating"))


def monthly_delivered_revenue(orders: DataFrame) -> DataFrame:
    """Return the count and revenue of delivered orders for each month that has any, oldest first."""
    monthly_totals = _delivered_by_month(orders).agg(
        figures.order_count(orders).alias("orders"),
        figures.revenue(orders).alias("revenue"),
    )
    date_parts = [year("month").alias("yr"), month("month").alias("mo")]
    return monthly_totals.select(*date_parts, "orders", "revenue").orderBy("yr", "mo")


def monthly_rated_trend(orders: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Return revenue and mean rating for the latest months with delivered, rated orders, newest first.

    Unrated orders are excluded, so totals can be lower than in :func:`monthly_delivered_revenue`.
    """
    monthly_metrics = _delivered_by_month(figures.rated(orders)).agg(
        figures.rated_count(orders).alias("orders"),
        figures.rated_revenue(orders).alias("revenue"),
        figures.mean_rating(orders).alias("avg_rating"),
    )
    latest_months = monthly_metrics.orderBy(desc("month")).limit(months)
    return latest_months.withColumn("month", month_label("month"))


def repeat_spend(orders: DataFrame) -> DataFrame:
    """Return order count and mean spend grouped by the stored repeat flag."""
    metrics_by_flag = orders.groupBy(
        col("is_repeat_customer").alias("repeat_customer")
    ).agg(
        figures.order_count(orders).alias("cnt"),
        figures.mean_amount(orders).alias("avg_spend"),
    )
    return metrics_by_flag.withColumn(
        "repeat_customer", col("repeat_customer").cast("string")
    )


def repeat_vs_new(orders: DataFrame) -> DataFrame:
    """Compare spend, rating and promo usage between repeat and new customers.

    Any non-null promo array counts as usage, even if empty. Orders with a null flag form a second 'New' row.
    """
    metrics_by_flag = orders.groupBy(
        col("is_repeat_customer").alias("customer_type")
    ).agg(
        figures.order_count(orders).alias("orders"),
        figures.mean_amount(orders).alias("avg_spend"),
        figures.mean_rating(orders).alias("avg_rating"),
        figures.promo_count(orders).alias("used_promo"),
    )
    return metrics_by_flag.withColumn(
        "customer_type", when(col("customer_type"), "Repeat").otherwise("New")
    )


def promo_code_revenue(orders: DataFrame) -> DataFrame:
    """Return order count, distinct customers, multi-code order count and earned revenue per promo code.

    Codes are trimmed and uppercased (ASCII only). An order counts once, at its full amount, for each of its codes.
    """
    normalized = transform(
        "promo_codes",
        lambda code: translate(trim(code), ascii_lowercase, ascii_uppercase),
    )
    codes = array_distinct(F.filter(normalized, lambda code: code != ""))
    redemptions = (
        orders.filter(isnotnull("promo_codes"))
        .select("customer_name", revenue_amount().alias("earned"), codes.alias("codes"))
        .select("*", explode_outer("codes").alias("promo_code"))
        # With a plain explode, Spark would infer a filter on the array and normalize it two more times.
        .filter(isnotnull("promo_code"))
    )
    return redemptions.groupBy("promo_code").agg(
        count("*").alias("orders"),
        count_distinct("customer_name").alias("customers"),
        count_if(size("codes") > 1).alias("stacked_orders"),
        total("earned").alias("revenue"),
    )


def _aggregate_by_status(
    orders: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    metrics_by_status = orders.groupBy(*within, "order_status").agg(
        figures.order_count(orders).alias("order_count"),
        figures.revenue(orders).alias("total_revenue"),
        figures.mean_amount(orders).alias("avg_order_value"),
        *extra_aggs,
    )
    return metrics_by_status.orderBy(desc("total_revenue"), "order_status")


def _delivered_by_month(orders: DataFrame) -> GroupedData:
    return orders.filter(col("order_status") == "delivered").groupBy(
        order_month().alias("month")
    )
