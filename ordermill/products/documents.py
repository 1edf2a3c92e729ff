"""Flattening, profiling and searching the product documents."""

import json
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
)

from ordermill.functions import documents

DOCUMENT_COLUMN = "product_metadata"


def flatten(orders: DataFrame) -> DataFrame:
    """Flatten each document into typed columns. Missing or invalid fields become null; no order is dropped."""
    fields = documents.extract_json_fields(
        DOCUMENT_COLUMN, "category", "sku", "quantity", "weight_kg", "is_fragile"
    )
    return orders.select("order_id", fields).select(
        "order_id",
        "category",
        "sku",
        documents.parse_int("quantity").alias("quantity"),
        documents.parse_double("weight_kg").alias("weight_kg"),
        documents.parse_boolean(col("is_fragile")).alias("is_fragile"),
    )


def profile_document_schema(orders: DataFrame) -> DataFrame:
    """Return the order count and date range for each top-level field and JSON type.

    A non-object document is counted once, with a null ``member`` and either its own type or 'invalid'.
    """
    is_non_object = isnull("members")
    fields_df = (
        orders.filter(isnotnull(DOCUMENT_COLUMN))
        .select(
            "order_date", documents.parse_document(DOCUMENT_COLUMN).alias("document")
        )
        .withColumn("members", documents.variant_to_map(col("document")))
        .select("*", explode_outer("members").alias("member", "value"))
        .filter(is_non_object | isnotnull("member"))
        .withColumn("value", coalesce("value", "document"))
    )
    json_type = coalesce(documents.json_type(col("value")), lit("invalid"))
    return fields_df.groupBy("member", json_type.alias("json_type")).agg(
        count("*").alias("orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def filter_by_json_pattern(orders: DataFrame, pattern: str) -> DataFrame:
    """Return the orders whose document contains ``pattern``, given as a JSON string."""
    parsed_pattern = json.loads(pattern, parse_float=Decimal)
    parsed_document = documents.parse_document(DOCUMENT_COLUMN)
    matches = documents.evaluate_once(
        parsed_document, lambda document: documents.contains(document, parsed_pattern)
    )
    return orders.filter(
        documents.may_contain(col(DOCUMENT_COLUMN), parsed_pattern) & matches
    )
