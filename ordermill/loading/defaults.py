"""Column defaults and surrogate keys for inserted rows."""

import secrets
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit, when

from ordermill.functions.draws import RandomDraws
from ordermill.operators.ordered import with_row_number
from ordermill.schema import DEFAULT_DELIVERY_WINDOW, INSERTABLE_COLUMNS, ORDER_SCHEMA


class LineIdRange(NamedTuple):
    """The minimum ``line_id``, maximum ``line_id`` and row count of a set of insert lines."""

    first: int | None
    last: int | None
    lines: int


def with_defaults(lines: DataFrame) -> DataFrame:
    """Apply defaults to insertable columns that are missing from ``lines`` or listed in a row's ``omitted`` array.

    ``is_repeat_customer`` defaults to false, ``delivery_window`` to three days, ``created_at`` to ``submitted_at``
    (or the current time if that column is absent), and all other columns to null. Explicit nulls are preserved.
    """
    default_created_at = (
        col("submitted_at")
        if "submitted_at" in lines.columns
        else lit(datetime.now(UTC))
    )
    defaults = {
        "is_repeat_customer": lit(False),
        "created_at": default_created_at,
        "delivery_window": lit(DEFAULT_DELIVERY_WINDOW),
    }

    def apply_default(name: str) -> Column:
        default = defaults.get(name, lit(None))
        if name not in lines.columns:
            return default.cast(ORDER_SCHEMA[name].dataType)
        if "omitted" not in lines.columns:
            return col(name)
        return when(array_contains("omitted", name), default).otherwise(col(name))

    return lines.withColumns({name: apply_default(name) for name in INSERTABLE_COLUMNS})


def get_max_order_id(orders: DataFrame) -> int:
    """Return the highest ``order_id``, or 0 for an empty table."""
    return orders.agg(F.max("order_id")).first()[0] or 0


def with_surrogate_keys(
    lines: DataFrame,
    after: int = 0,
    seed: int | None = None,
    extent: LineIdRange | None = None,
) -> DataFrame:
    """Add a UUID and a sequential ``order_id`` starting at ``after + 1``, ordered by the unique ``line_id``.

    The UUID is derived from the key and a salt generated once per call, so it is stable across task retries
    but differs between loads. Pass ``seed`` to replace the random salt when the output must be reproducible.
    """
    min_line_id, max_line_id, row_count = (
        extent or lines.agg(F.min("line_id"), F.max("line_id"), count("*")).first()
    )
    if row_count and max_line_id - min_line_id + 1 == row_count:
        # Contiguous line IDs only need an offset, which avoids a shuffle.
        keyed = lines.withColumn(
            "order_id", col("line_id").cast("long") - min_line_id + (after + 1)
        )
    else:
        keyed = with_row_number(
            lines, "order_id", ["line_id"], start=after + 1, row_count=row_count
        )
    salt = secrets.randbits(128) if seed is None else seed
    return keyed.withColumn(
        "order_uuid", RandomDraws(col("order_id"), salt).uuid("order_uuid")
    )
