"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.registry import Query
from ordermill.schema import ORDER_SCHEMA
from ordermill.sources import tables

Record = Mapping[str, Any]

INPUT_TABLES = (
    tables.SOURCE_ORDERS,
    tables.ORDER_SNAPSHOTS,
    tables.EXTRACT_RUNS,
    tables.ORDER_CHANGES,
    tables.CHANGE_COMMITS,
    tables.STAGED_ORDERS,
    tables.ORDER_INSERTS,
)
NOON = datetime(2026, 1, 15, 12, tzinfo=UTC)


def order(order_id: int | None, **changes: Any) -> dict[str, Any]:
    """Build a valid synthetic order and apply the given column overrides."""
    row = {
        "order_id": order_id,
        "order_uuid": f"uuid-{order_id}",
        "customer_name": "Ada Example",
        "shipping_address": "1/2 Test Lane Sampleton, NSW 2000",
        "order_amount": "10.00",
        "customer_rating": 4,
        "is_repeat_customer": False,
        "order_date": date(2026, 1, 15),
        "created_at": NOON,
        "delivery_window": "3 days",
        "product_metadata": '{"category": "tools", "sku": "SKU-1", "quantity": 1}',
        "promo_codes": None,
        "order_status": "delivered",
        "delivery_lat": -33.5,
        "delivery_lon": 151.25,
        **changes,
    }
    return {
        **row,
        "order_amount": (
            None if row["order_amount"] is None else Decimal(row["order_amount"])
        ),
    }


def change(
    change_id: int, op: str, order_id: int, hours: float = 0, **changes: Any
) -> dict[str, Any]:
    """Build a CDC event at ``hours`` after noon with no ingestion delay. Deletes contain only the key by default."""
    changed_at = NOON + timedelta(hours=hours)
    row = (
        {"order_id": order_id, **changes}
        if op == "delete"
        else order(order_id, **changes)
    )
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": changed_at,
        **row,
    }


def staged(stage_id: int, order_id: int | None, **changes: Any) -> dict[str, Any]:
    return {"stage_id": stage_id, "received_at": NOON, **order(order_id, **changes)}


def line(line_id: int, batch_id: int = 1, **changes: Any) -> dict[str, Any]:
    return {
        "line_id": line_id,
        "batch_id": batch_id,
        "submitted_at": NOON,
        "omitted": [],
        **order(0, **changes),
    }


def arrow_table(rows: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Record], schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **rows: Iterable[Record]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(rows.get(table.name, ()), table.schema),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def records(rows: DataFrame) -> list[dict[str, Any]]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row.values()) for row in records(rows.select(*columns or rows.columns))
    ]


def duckdb_result(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in statement:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


@contextmanager
def running_selected(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Query],
    data_dir: str,
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run queries concurrently, each in its own Spark session, and yield their futures by name.

    Only queries matching the ``name`` parameter of the module's selected tests are submitted.
    """

    def run_query(name: str) -> pa.Table:
        return queries[name](spark.newSession(), data_dir).toArrow()

    cases = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    selected_names = {item.callspec.params.get("name") for item in cases}
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in queries
            if name in selected_names
        }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_same_value, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise :class:`SimulatedCrash` instead of running on the given call (1-based)."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def crash_or_delegate(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == call:
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with patch.object(owner, method, crash_or_delegate):
        yield


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[dict[str, Any]]:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_columns]
    )


def _same_value(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
