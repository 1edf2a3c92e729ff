"""A revenue cube with all subtotals, backing the status, month and category reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, count, explode, lit, when

from ordermill.functions.documents import extract_json_field
from ordermill.functions.numbers import total
from ordermill.functions.times import month_label, order_month

DIMENSIONS = ("month", "order_status", "category")


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and exact distinct customers for every grouping set of month, status and category.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for status and 1 for category.
    It distinguishes a subtotal's null from an unknown category.

    A built-in cube with a distinct count would shuffle each customer's rows eight times. Repartitioning
    the pre-aggregated rows by customer first lets each level count customers within a partition.
    Skew is bounded, since no customer can have more pre-aggregated rows than the result has rows.
    """
    category = extract_json_field("product_metadata", "category")
    grouped = orders.groupBy(
        order_month().alias("month"),
        "order_status",
        category.alias("category"),
        "customer_name",
    )
    masked_dimensions = {
        name: when(bit_get("level", lit(bit)) == 0, col(name))
        for bit, name in enumerate(DIMENSIONS[::-1])
    }
    sums = F.sum("orders").alias("orders"), total("revenue").alias("revenue")
    return (
        grouped.agg(count("*").alias("orders"), F.sum("order_amount").alias("revenue"))
        .repartition("customer_name")
        .withColumn("level", explode(lit(list(range(2 ** len(DIMENSIONS))))))
        .withColumns(masked_dimensions)
        .groupBy("level", *DIMENSIONS, "customer_name")
        .agg(*sums)
        .groupBy("level", *DIMENSIONS)
        .agg(*sums, count("customer_name").alias("customers"))
        .withColumn("month", month_label("month"))
    )
