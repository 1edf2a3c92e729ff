"""Aggregate expressions shared by the reports. Each gives the same result on raw and pre-aggregated orders.

A standalone report reads only the columns it needs. A job with several reports scans the orders once to
build a pre-aggregated :func:`digest`, then passes it to each report in place of the raw orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

DIGEST_KEYS = ("order_date", "order_status", "is_repeat_customer")

# Digest column -> (SQL aggregate over raw orders, function that merges the partial aggregates).
_PARTIAL_AGGREGATES = {
    "orders_seen": ("count(*)", F.sum),
    "amounts_seen": ("count(order_amount)", F.sum),
    "amounts_sum": ("sum(order_amount)", F.sum),
    "amounts_min": ("min(order_amount)", F.min),
    "amounts_max": ("max(order_amount)", F.max),
    "ratings_seen": ("count(customer_rating)", F.sum),
    "ratings_sum": ("sum(customer_rating)", F.sum),
    "rated_amounts_sum": (
        "sum(order_amount) FILTER (WHERE customer_rating IS NOT NULL)",
        F.sum,
    ),
    "promo_lists_seen": ("count(promo_codes)", F.sum),
}


def digest(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pre-aggregate orders by date, status and repeat flag, giving about 4,400 rows per year at any volume.

    Any ``extra_aggs`` are computed in the same scan.
    """
    return orders.groupBy(*DIGEST_KEYS).agg(
        *(_part(orders, name).alias(name) for name in _PARTIAL_AGGREGATES), *extra_aggs
    )


def order_count(orders: DataFrame) -> Column:
    """Count the orders."""
    return _part(orders, "orders_seen")


def revenue(orders: DataFrame) -> Column:
    """Sum the order amounts, returning null if there are none."""
    return _part(orders, "amounts_sum")


def min_amount(orders: DataFrame) -> Column:
    """Return the minimum order amount."""
    return _part(orders, "amounts_min")


def max_amount(orders: DataFrame) -> Column:
    """Return the maximum order amount."""
    return _part(orders, "amounts_max")


def mean_amount(orders: DataFrame) -> Column:
    """Return the mean amount in the amount column's type, rounded to six decimals like SQL ``avg``, then to two."""
    mean = F.round(try_divide(revenue(orders), _part(orders, "amounts_seen")), 6)
    amount_column = "amounts_max" if "amounts_max" in orders.columns else "order_amount"
    return F.round(mean, 2).cast(orders.schema[amount_column].dataType)


def rated(orders: DataFrame) -> DataFrame:
    """Filter to rated orders, or to digest rows that include any. The predicate is pushed down to the scan."""
    return orders.filter(
        "ratings_seen > 0"
        if "ratings_seen" in orders.columns
        else "customer_rating IS NOT NULL"
    )


def rated_count(orders: DataFrame) -> Column:
    """Count the orders that have a rating."""
    return _part(orders, "ratings_seen")


def rated_revenue(orders: DataFrame) -> Column:
    """Sum the amounts of orders that have a rating."""
    return _part(orders, "rated_amounts_sum")


def mean_rating(orders: DataFrame) -> Column:
    """Return the mean of the non-null ratings, rounded to two decimals."""
    return F.round(try_divide(_part(orders, "ratings_sum"), rated_count(orders)), 2)


def promo_count(orders: DataFrame) -> Column:
    """Count the orders with non-null ``promo_codes``, including empty arrays."""
    return _part(orders, "promo_lists_seen")


def _part(df: DataFrame, name: str) -> Column:
    agg_sql, merge_fn = _PARTIAL_AGGREGATES[name]
    if name in df.columns:
        return merge_fn(name).cast(df.schema[name].dataType)
    return expr(agg_sql)
