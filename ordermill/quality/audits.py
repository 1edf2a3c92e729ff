"""Cross-row data quality audits: key gaps, duplicate submissions, incorrect flags and amount outliers."""

from datetime import timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    min_by,
    shiftright,
    signum,
    sqrt,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from ordermill.functions.documents import extract_json_field
from ordermill.functions.numbers import floor_div, total
from ordermill.functions.times import (
    MICROS_PER_SECOND,
    to_micros,
    month_label,
    order_month,
)
from ordermill.operators.ordered import with_preceding_aggregate
from ordermill.operators.quantiles import exact_quantiles
from ordermill.operators.skew import Lookup
from ordermill.schema import TOTAL_TYPE
from ordermill.sources.storage import materialize

RESUBMISSION_WINDOW = timedelta(minutes=10)
DUPLICATE_KEY_COLUMNS = (
    "customer_name",
    "shipping_address",
    "order_amount",
    "product_metadata",
)
OUTLIER_SPREAD_MULTIPLIER = 3

# Limits fan-out to 2^18 at each level of key blocks, including the top level (the whole key space).
KEY_BLOCK_BITS = (12, 30, 47)


def key_gaps(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Return each range of missing values between the minimum and maximum of a unique key, in ascending order.

    Adjacent keys are compared within blocks of 4,096 values. Each block is then reduced to its min/max
    range, and ranges are compared within progressively larger blocks, keeping window partitions small.
    """
    ranges_df = df.filter(isnotnull(key)).select(
        *(col(key).cast("long").alias(name) for name in ("first", "last"))
    )
    gap_dfs = []
    for bits in KEY_BLOCK_BITS:
        block_id = shiftright("first", bits)
        gap_dfs.append(_gaps_between(ranges_df, Window.partitionBy(block_id)))
        ranges_df = ranges_df.groupBy(block_id).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    gap_dfs.append(_gaps_between(ranges_df, Window.partitionBy()))
    return reduce(DataFrame.unionByName, gap_dfs).orderBy("gap_start")


def _gaps_between(ranges_df: DataFrame, block_window: WindowSpec) -> DataFrame:
    previous_end = col("before")
    current_start = col("first")
    return (
        ranges_df.withColumn("before", lag("last").over(block_window.orderBy("first")))
        .filter(previous_end + 1 < current_start)
        .select(
            (previous_end + 1).alias("gap_start"),
            (current_start - 1).alias("gap_end"),
            (current_start - 1 - previous_end).alias("missing_keys"),
        )
    )


def reused_references(orders: DataFrame) -> DataFrame:
    """Return the ``order_uuid`` values shared by multiple orders. This business key should be unique.

    ``surplus_amount`` is the overstated revenue if every order after the first is a duplicate.
    """
    uuid_stats_df = orders.groupBy("order_uuid").agg(
        count("*").alias("orders"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        (F.sum("order_amount") - min_by("order_amount", "order_id"))
        .cast(TOTAL_TYPE)
        .alias("surplus_amount"),
    )
    return uuid_stats_df.filter(col("orders") > 1)


def duplicate_submissions(
    orders: DataFrame, max_interval: timedelta = RESUBMISSION_WINDOW
) -> DataFrame:
    """Return orders created at most ``max_interval`` after one with the same customer, address, amount and product.

    Candidate duplicates are first identified by hash, so the string columns are shuffled only for those rows.
    """
    hashed_df = orders.withColumn("purchase", xxhash64(*DUPLICATE_KEY_COLUMNS))
    duplicate_hashes_df = (
        hashed_df.groupBy("purchase").count().filter("count > 1").select("purchase")
    )
    candidates_df = Lookup(duplicate_hashes_df, ["purchase"]).join(
        hashed_df, "left_semi"
    )
    events_df = candidates_df.select(
        *DUPLICATE_KEY_COLUMNS,
        unix_micros("created_at").alias("at"),
        "order_id",
        "order_uuid"
    )
    event = struct("at", "order_id", "order_uuid")
    lagged_df = with_preceding_aggregate(
        events_df, "previous", F.max, event, ["at", "order_id"], DUPLICATE_KEY_COLUMNS
    )
    elapsed_micros = col("at") - col("previous.at")
    return lagged_df.filter(elapsed_micros <= to_micros(max_interval)).select(
        "order_id",
        col("previous.order_id").alias("previous_order_id"),
        floor_div(elapsed_micros, MICROS_PER_SECOND).alias("seconds_apart"),
        col("order_uuid").eqNullSafe(col("previous.order_uuid")).alias("same_uuid"),
        "order_amount",
    )


def repeat_flag_audit(orders: DataFrame) -> DataFrame:
    """Return monthly order count and revenue by stored repeat flag and the flag derived from order history.

    Every order is initially counted as a repeat, then offsetting entries reclassify each customer's first
    order. First orders come from an aggregation, which avoids sorting or joining customer histories.
    """
    labeled_df = orders.withColumns(
        {"month": order_month(), "stored_repeat": col("is_repeat_customer")}
    )
    first_order = F.min(
        struct("created_at", "order_id", "month", "stored_repeat", "order_amount")
    )
    first_orders_df = (
        labeled_df.groupBy("customer_name")
        .agg(first_order.alias("first"))
        .select("first.*")
    )

    def explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
        return df.select(
            "month", "stored_repeat", "order_amount", inline(array(*entries))
        )

    def make_entry(repeat: bool, sign: int) -> Column:
        return struct(lit(repeat).alias("derived_repeat"), lit(sign).alias("sign"))

    signed_amount = when(col("sign") > 0, col("order_amount")).otherwise(
        -col("order_amount")
    )
    return (
        explode_entries(labeled_df, make_entry(repeat=True, sign=1))
        .unionByName(
            explode_entries(
                first_orders_df,
                make_entry(repeat=True, sign=-1),
                make_entry(repeat=False, sign=1),
            )
        )
        .groupBy("month", "stored_repeat", "derived_repeat")
        .agg(F.sum("sign").alias("orders"), total(signed_amount).alias("revenue"))
        .filter(col("orders") > 0)
        .withColumn("month", month_label("month"))
    )


def amount_outliers(
    orders: DataFrame, iqr_multiplier: int = OUTLIER_SPREAD_MULTIPLIER
) -> DataFrame:
    """Return orders whose amount is more than ``iqr_multiplier`` IQRs outside their category's exact quartiles."""
    category = extract_json_field("product_metadata", "category").alias("category")
    amounts_df = materialize(
        orders.select("order_id", category, "order_amount"), "category-amounts"
    )
    amount = col("order_amount")
    q1 = col("q1")
    q3 = col("q3")
    # Bin by the square root of the 12-digit amount in cents: at most a million bins, narrow where amounts are dense.
    amount_bin = floor(signum(amount) * sqrt(F.abs(amount)) * 10)
    quartiles_df = exact_quantiles(
        amounts_df,
        "category",
        "order_amount",
        amount_bin,
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    margin = (q3 - q1) * iqr_multiplier
    bounds_df = quartiles_df.select(
        "category",
        q1,
        q3,
        (q1 - margin).alias("lowest"),
        (q3 + margin).alias("highest"),
    )
    joined_df = Lookup(bounds_df, ["category"]).join(amounts_df)
    return joined_df.filter(~amount.between(col("lowest"), col("highest"))).drop(
        "lowest", "highest"
    )
