"""Generate synthetic orders at any scale. The same seed produces the same rows regardless of partitioning."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_sub,
    lit,
    lpad,
    rint,
    struct,
    to_json,
    when,
)

from ordermill.functions.draws import RandomDraws
from ordermill.functions.times import MICROS_PER_SECOND, utc_instant
from ordermill.schema import AMOUNT_TYPE, DELIVERY_WINDOWS, MAX_RATING, MIN_RATING

ROWS_PER_TASK = 2_000_000
HISTORY_DAYS = 730

# Synthetic customer names, locations, product categories and promo codes.
NAMES = tuple(
    f"{first_name} {last_name}"
    for first_name, last_name in product(
        ("Anika", "Bruno", "Celeste", "Dashiell", "Esme", "Florian", "Greta", "Hollis"),
        ("Ashgrove", "Brightwater", "Calloway", "Dunmore", "Everhart"),
    )
)
STREETS = tuple(
    f"{name} {suffix}"
    for name, suffix in product(
        ("Acacia", "Banksia", "Jarrah", "Myrtle", "Wattle"), ("Lane", "Parade")
    )
)
CITIES = tuple(
    f"{prefix}{suffix}"
    for prefix, suffix in product(
        ("Amber", "Copper", "Fern", "Heron", "Salt"), ("ford", "vale")
    )
)
CATEGORIES = (
    "audio",
    "bakeware",
    "camping",
    "crafts",
    "footwear",
    "games",
    "lighting",
    "pantry",
    "pets",
    "tools",
)
MAIN_CODES = ("AUTUMN12", "FIRSTBUY", "FREESHIP", "MEMBER8", "WEEKEND")
STACKED_CODES = ("APPONLY", "BULK6", "FRIEND7", "RETURN9", "STUDENT")

# Australian states and territories, and a bounding box covering southern Australia.
STATES = ("ACT", "NSW", "NT", "QLD", "SA", "TAS", "VIC", "WA")
LATITUDES = (-43.6, -27.8)
LONGITUDES = (113.3, 154.0)

# Sampling weights for order statuses, amount ranges and promo code counts.
STATUS_WEIGHTS = {
    "pending": 2,
    "processing": 4,
    "shipped": 6,
    "delivered": 7,
    "cancelled": 2,
    "refunded": 1,
}
AMOUNT_WEIGHTS = {(0, 300): 70, (300, 1_000): 27, (1_000, 5_000): 3}
PROMO_WEIGHTS = {0: 40, 1: 42, 2: 18}

RATED_FRACTION = 0.9
REPEAT_FRACTION = 0.35
FRAGILE_SHARE = 0.2


def generate_orders(
    spark: SparkSession, count: int, as_of: date, seed: int = 0
) -> DataFrame:
    """Generate ``count`` insert lines dated in the two years up to ``as_of``, with ``line_id`` starting at 1."""
    if count < 0:
        raise ValueError("The number of orders cannot be negative")
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    rng = RandomDraws(col("line_id"), seed)
    rating = rng.nearest_integer("rating", MIN_RATING, MAX_RATING).cast("smallint")
    amounts = [
        (rng.uniform("amount", *bounds), weight)
        for bounds, weight in AMOUNT_WEIGHTS.items()
    ]
    statuses = [(lit(status), weight) for status, weight in STATUS_WEIGHTS.items()]
    columns = {
        "customer_name": rng.pick("name", NAMES),
        "shipping_address": _address(rng),
        "order_amount": rng.weighted("band", amounts).cast(AMOUNT_TYPE),
        "customer_rating": when(rng.chance("rated", RATED_FRACTION), rating),
        "is_repeat_customer": rng.chance("repeat", REPEAT_FRACTION),
        "order_date": _random_past_date(rng, "order day", as_of),
        "created_at": _random_created_at(rng, as_of),
        "delivery_window": rng.pick("window", DELIVERY_WINDOWS),
        "product_metadata": _product(rng),
        "promo_codes": _promo_codes(rng),
        "order_status": rng.weighted("status", statuses),
        "delivery_lat": _coordinate(rng, "latitude", *LATITUDES).cast("float"),
        "delivery_lon": _coordinate(rng, "longitude", *LONGITUDES),
    }
    return (
        spark.range(1, count + 1, numPartitions=num_partitions)
        .toDF("line_id")
        .withColumns(columns)
    )


def _address(rng: RandomDraws) -> Column:
    house_number = concat_ws(
        "/", rng.nearest_integer("unit", 1, 21), rng.nearest_integer("number", 1, 201)
    )
    street_line = concat_ws(
        " ", house_number, rng.pick("street", STREETS), rng.pick("city", CITIES)
    )
    region = concat_ws(
        " ", rng.pick("state", STATES), rng.nearest_integer("postcode", 1_000, 9_999)
    )
    return concat_ws(", ", street_line, region)


def _random_past_date(rng: RandomDraws, name: str, as_of: date) -> Column:
    return date_sub(lit(as_of), rng.nearest_integer(name, 0, HISTORY_DAYS))


def _random_created_at(rng: RandomDraws, as_of: date) -> Column:
    minutes = rng.nearest_integer("hour", 8, 22) * 60 + rng.nearest_integer(
        "minute", 0, 59
    )
    return utc_instant(
        _random_past_date(rng, "creation day", as_of),
        minutes.cast("long") * 60 * MICROS_PER_SECOND,
    )


def _product(rng: RandomDraws) -> Column:
    sku_number = rng.nearest_integer("sku", 0, 99_999).cast("string")
    fields = {
        "category": rng.pick("category", CATEGORIES),
        "sku": concat(lit("SKU-"), lpad(sku_number, 5, "0")),
        "quantity": rng.nearest_integer("quantity", 1, 10),
        "weight_kg": rng.uniform("weight", 0.1, 20.0).cast("decimal(4,2)"),
        "is_fragile": rng.chance("fragile", FRAGILE_SHARE),
    }
    return to_json(struct(*(value.alias(name) for name, value in fields.items())))


def _promo_codes(rng: RandomDraws) -> Column:
    codes = [rng.pick("main code", MAIN_CODES), rng.pick("stacked code", STACKED_CODES)]
    choices = [
        (array(*codes[:size]) if size else lit(None), weight)
        for size, weight in PROMO_WEIGHTS.items()
    ]
    return rng.weighted("promo", choices)


def _coordinate(rng: RandomDraws, name: str, low: float, high: float) -> Column:
    """Return a random coordinate in degrees, rounded to six decimal places."""
    return rint(rng.uniform(name, low, high) * 1e6) / 1e6
