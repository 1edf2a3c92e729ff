"""Exact integer and monetary arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from ordermill.schema import REVENUE_STATUSES, TOTAL_TYPE


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without the precision loss of casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return -floor_div(-value, divisor)


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp ``value`` to the range ``[lower_bound, upper_bound]``."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def is_revenue(statuses: Sequence[str] = REVENUE_STATUSES) -> Column:
    """Check whether an order's amount counts as earned revenue."""
    return col("order_status").isin(*statuses)


def revenue_amount() -> Column:
    """Return the order amount if it counts as revenue, otherwise null."""
    return when(is_revenue(), col("order_amount"))
