"""Schemas, allowed values and limits for the orders table and its related tables."""

from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Order lifecycle statuses.
STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "refunded")
OPEN_STATUSES = ("pending", "processing", "shipped")
REVENUE_STATUSES = ("shipped", "delivered")
LOST_STATUSES = ("cancelled", "refunded")

# Columns that the orders table declares NOT NULL.
REQUIRED_COLUMNS = (
    "order_id",
    "order_uuid",
    "customer_name",
    "shipping_address",
    "order_amount",
    "is_repeat_customer",
    "order_date",
    "created_at",
    "delivery_window",
    "order_status",
)

# Mutable columns whose change history is tracked.
TRACKED_COLUMNS = (
    "order_status",
    "order_amount",
    "customer_rating",
    "shipping_address",
)

# Length and range limits declared by the orders table.
MAX_NAME_LENGTH = 100
MAX_STATUS_LENGTH = 20
MAX_AMOUNT = Decimal("9999999999.99")
MIN_RATING = 1
MAX_RATING = 5

# Available delivery windows (one to seven days) and the column default.
DELIVERY_WINDOWS = ("1 day", "2 days", "3 days", "4 days", "5 days", "6 days", "7 days")
DEFAULT_DELIVERY_WINDOW = "3 days"

# Placeholder name for customers without an account.
GUEST_NAME = "Guest Checkout"

AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(22, 2)


def _order_fields(amount_type: DecimalType) -> list[StructField]:
    return [
        StructField("order_id", LongType()),
        StructField("order_uuid", StringType()),
        StructField("customer_name", StringType()),
        StructField("shipping_address", StringType()),
        StructField("order_amount", amount_type),
        StructField("customer_rating", ShortType()),
        StructField("is_repeat_customer", BooleanType()),
        StructField("order_date", DateType()),
        StructField("created_at", TimestampType()),
        StructField("delivery_window", StringType()),
        StructField("product_metadata", StringType()),
        StructField("promo_codes", ArrayType(StringType())),
        StructField("order_status", StringType()),
        StructField("delivery_lat", FloatType()),
        StructField("delivery_lon", DoubleType()),
    ]


ORDER_SCHEMA = StructType(_order_fields(AMOUNT_TYPE))
ORDER_COLUMNS = tuple(ORDER_SCHEMA.fieldNames())

# Inserts can supply every column except the two that the table generates.
GENERATED_COLUMNS = ("order_id", "order_uuid")
INSERTABLE_COLUMNS = tuple(
    name for name in ORDER_COLUMNS if name not in GENERATED_COLUMNS
)

SNAPSHOT_SCHEMA = StructType([*ORDER_SCHEMA, StructField("run", StringType())])

RUN_LOG_SCHEMA = StructType(
    [StructField("run", StringType()), StructField("finished_at", TimestampType())]
)

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *ORDER_SCHEMA,
    ]
)

COMMIT_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("transaction_id", LongType()),
        StructField("commit_position", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

STAGED_SCHEMA = StructType(
    [
        StructField("stage_id", LongType()),
        StructField("received_at", TimestampType()),
        *_order_fields(DecimalType(18, 2)),
    ]
)

INSERT_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("omitted", ArrayType(StringType())),
        *(
            field
            for field in _order_fields(DecimalType(18, 4))
            if field.name in INSERTABLE_COLUMNS
        ),
    ]
)
