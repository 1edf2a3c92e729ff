"""Tests for column defaults, surrogate keys, atomic loads and generated data distributions."""

import json
import math
import re
import uuid
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from importlib import resources
from pathlib import Path

import pytest

from ordermill.loading import generate
from ordermill.loading.defaults import with_defaults, with_surrogate_keys
from ordermill.loading.queries import fill_defaults
from ordermill.loading.table import COMMENT, OrdersTable, InsertRejectedError
from ordermill.plans.queries import create_and_seed_job
from ordermill.plans.seed import create_and_seed
from ordermill.schema import INSERT_SCHEMA, ORDER_SCHEMA
from ordermill.sources.tables import SOURCE_ORDERS
from tests.support import (
    NOON,
    assert_same_rows,
    duckdb_result,
    make_dataframe,
    line,
    records,
    collect_tuples,
)

AS_OF = date(2026, 3, 16)
SEEDED_ORDER_COUNT = 30_000


@pytest.fixture
def table(folder) -> OrdersTable:
    return OrdersTable.recreate(folder, "loading_tests.orders")


def test_defaults_apply_only_to_omitted_columns(spark):
    omitted_columns = [
        "is_repeat_customer",
        "created_at",
        "delivery_window",
        "customer_rating",
    ]
    lines = [
        line(1, omitted=omitted_columns, is_repeat_customer=True, created_at=None),
        line(2, **dict.fromkeys(omitted_columns)),
    ]
    filled_df = with_defaults(make_dataframe(spark, lines, INSERT_SCHEMA)).orderBy(
        "line_id"
    )
    assert collect_tuples(filled_df, *omitted_columns) == [
        (False, NOON, "3 days", None),
        (None, None, None, None),
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_fill_defaults_matches_reference_sql_and_generates_unique_uuids(
    spark, data_dirs, tables
):
    result = fill_defaults(spark, data_dirs[tables]).toArrow()
    reference_sql = (
        resources.files("ordermill.loading")
        / "sql"
        / "lines_with_keys_and_defaults.sql"
    ).read_text()
    assert result.column_names == ["line_id", *ORDER_SCHEMA.names]
    assert_same_rows(
        result.drop_columns("order_uuid"),
        duckdb_result(reference_sql, data_dirs[tables]),
    )
    order_uuids = result["order_uuid"].to_pylist()
    assert sorted(
        {str(uuid.UUID(value, version=4)) for value in order_uuids}
    ) == sorted(order_uuids)


def test_insert_accepts_column_subset_in_any_order(spark, table):
    insert_columns = [
        "order_status",
        "order_date",
        "order_amount",
        "shipping_address",
        "customer_name",
        "line_id",
    ]
    table.insert(
        make_dataframe(spark, [line(1, order_amount="1.005")], INSERT_SCHEMA).select(
            *insert_columns
        )
    )
    (stored_row,) = records(table.read())
    assert datetime.now(UTC) - stored_row["created_at"] < timedelta(minutes=5)
    assert stored_row["order_amount"] == Decimal("1.01")
    assert (stored_row["delivery_window"], stored_row["promo_codes"]) == (
        "3 days",
        None,
    )


def test_surrogate_keys_continue_across_inserts_in_line_order(spark, table):
    table.insert(
        make_dataframe(
            spark,
            [line(8, customer_name="b"), line(7, customer_name="a")],
            INSERT_SCHEMA,
        )
    )
    table.insert(
        make_dataframe(
            spark,
            [line(90, customer_name="d"), line(-4, customer_name="c")],
            INSERT_SCHEMA,
        )
    )
    assert sorted(collect_tuples(table.read(), "order_id", "customer_name")) == list(
        enumerate("abcd", start=1)
    )
    assert len(set(collect_tuples(table.read(), "order_uuid"))) == 4


def test_uuids_are_unique_across_loads_and_stable_on_recomputation(spark):
    lines_df = make_dataframe(spark, map(line, range(0, 60, 3)), INSERT_SCHEMA)
    first_df, second_df = (
        with_surrogate_keys(lines_df).select("order_id", "order_uuid") for _ in range(2)
    )
    assert sorted(collect_tuples(first_df)) == sorted(
        collect_tuples(first_df.repartition(3))
    )
    assert (
        len(
            {
                *collect_tuples(first_df, "order_uuid"),
                *collect_tuples(second_df, "order_uuid"),
            }
        )
        == 40
    )


def test_seeding_is_deterministic_for_same_seed(folder):
    assert_same_rows(
        *(
            create_and_seed(folder, "loading_tests.seeded", 50, seed=5, as_of=AS_OF)
            for _ in range(2)
        )
    )


def test_rejected_fill_preserves_existing_table(spark, table):
    table.insert(make_dataframe(spark, [line(1)], INSERT_SCHEMA))
    with pytest.raises(
        InsertRejectedError, match="1 rows break type_limit on order_amount"
    ):
        table.fill(
            make_dataframe(
                spark, [line(1), line(2, order_amount="9999999999.995")], INSERT_SCHEMA
            )
        )
    assert table.read().count() == 1


def test_single_invalid_row_rejects_entire_insert(spark, table):
    with pytest.raises(
        InsertRejectedError, match="1 rows break range on customer_rating"
    ):
        table.insert(
            make_dataframe(spark, [line(1), line(2, customer_rating=6)], INSERT_SCHEMA)
        )
    assert table.read().isEmpty()


def test_invalid_batches_are_rejected_atomically_with_reasons(spark, table):
    lines = [
        line(1, batch_id=1, order_amount="-0.0049"),
        line(2, batch_id=2),
        line(3, batch_id=2, order_amount="9999999999.995", omitted=["order_date"]),
        line(4, batch_id=1),
    ]
    report = table.load_batches(make_dataframe(spark, lines, INSERT_SCHEMA))
    assert sorted(collect_tuples(report.batches)) == [
        (1, 2, 0, True, 2, 10),
        (2, 2, 1, False, 0, 0),
    ]
    assert sorted(collect_tuples(report.refusals)) == [
        (2, "not_null", "order_date", 1),
        (2, "type_limit", "order_amount", 1),
    ]
    assert sorted(collect_tuples(table.read(), "order_id", "order_amount")) == [
        (1, 0),
        (2, 10),
    ]


def test_recreate_empties_table_without_deleting_files(spark, folder, table):
    table.insert(make_dataframe(spark, [line(1)], INSERT_SCHEMA))
    files = set(Path(folder.path).rglob("*.parquet"))
    recreated_table = OrdersTable.recreate(folder, table.name)
    assert (
        recreated_table.read().isEmpty()
        and recreated_table.read().schema == ORDER_SCHEMA
    )
    assert spark.catalog.getTable(table.name).description == COMMENT
    assert files and files == set(Path(folder.path).rglob("*.parquet"))


def test_recreate_does_not_drop_managed_table(spark, folder):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        OrdersTable.recreate(folder, "default.precious")
    assert spark.table("default.precious").count() == 3


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    baseline_df = generate.generate_orders(spark, 500, AS_OF, seed=3)
    monkeypatch.setattr(generate, "ROWS_PER_TASK", 7)
    assert_same_rows(generate.generate_orders(spark, 500, AS_OF, seed=3), baseline_df)
    assert (
        generate.generate_orders(spark, 500, AS_OF, seed=4)
        .intersect(baseline_df)
        .isEmpty()
    )


@pytest.mark.parametrize("tables", ["sf0.001", "empty"])
def test_seeded_table_has_order_schema_and_source_row_count(spark, data_dirs, tables):
    seeded_df = create_and_seed_job(spark, data_dirs[tables])
    assert (seeded_df.schema, seeded_df.count()) == (
        ORDER_SCHEMA,
        SOURCE_ORDERS.read(spark, data_dirs[tables]).count(),
    )


def assert_distribution(values, weights: dict) -> None:
    counts = Counter(values)
    assert set(counts) == set(weights)
    for value, weight in weights.items():
        probability = weight / sum(weights.values())
        assert abs(counts[value] / counts.total() - probability) < 5 * math.sqrt(
            probability * (1 - probability) / counts.total()
        )


def rounded_uniform_weights(values) -> dict:
    return {value: 1 if value in (values[0], values[-1]) else 2 for value in values}


def test_seeded_table_has_expected_distributions(folder):
    orders = records(
        create_and_seed(
            folder, "loading_tests.seeded", SEEDED_ORDER_COUNT, seed=1, as_of=AS_OF
        )
    )

    def get_column(name: str) -> list:
        return [row[name] for row in orders]

    assert sorted(get_column("order_id")) == list(range(1, SEEDED_ORDER_COUNT + 1))
    assert len(set(get_column("order_uuid"))) == SEEDED_ORDER_COUNT
    assert all(
        str(uuid.UUID(value, version=4)) == value for value in get_column("order_uuid")
    )
    assert all(
        re.fullmatch(r"\d+/\d+ \w+ \w+ \w+, [A-Z]{2,3} \d{4}", address)
        for address in get_column("shipping_address")
    )
    assert all(
        -43.6001 < row["delivery_lat"] < -27.7999
        and 113.3 <= row["delivery_lon"] <= 154
        for row in orders
    )

    assert len(generate.NAMES) == 40
    assert_distribution(
        get_column("customer_name"), rounded_uniform_weights(generate.NAMES)
    )
    amount_buckets = (
        (amount > 300) + (amount > 1_000) + (amount > 5_000)
        for amount in get_column("order_amount")
    )
    assert_distribution(amount_buckets, {0: 70, 1: 27, 2: 3})
    assert_distribution(
        get_column("customer_rating"), {None: 8, 1: 9, 2: 18, 3: 18, 4: 18, 5: 9}
    )
    assert_distribution(get_column("is_repeat_customer"), {True: 35, False: 65})
    assert_distribution(
        get_column("delivery_window"),
        rounded_uniform_weights(["1 day", *(f"{n} days" for n in range(2, 8))]),
    )
    assert_distribution(
        (codes and len(codes) for codes in get_column("promo_codes")),
        {None: 40, 1: 42, 2: 18},
    )
    status_weights = {
        "delivered": 7,
        "shipped": 6,
        "processing": 4,
        "pending": 2,
        "cancelled": 2,
        "refunded": 1,
    }
    assert_distribution(get_column("order_status"), status_weights)

    assert_distribution(
        ((AS_OF - day).days for day in get_column("order_date")),
        rounded_uniform_weights(range(731)),
    )
    assert_distribution(
        ((AS_OF - ts.date()).days for ts in get_column("created_at")),
        rounded_uniform_weights(range(731)),
    )
    assert_distribution(
        (ts.hour for ts in get_column("created_at")),
        rounded_uniform_weights(range(8, 23)),
    )
    assert (
        sum(row["order_date"] == row["created_at"].date() for row in orders)
        < SEEDED_ORDER_COUNT / 300
    )

    products = [json.loads(raw_json) for raw_json in get_column("product_metadata")]
    assert all(
        re.fullmatch(r"SKU-\d{5}", item["sku"]) and 0.1 <= item["weight_kg"] <= 20
        for item in products
    )
    assert_distribution(
        (item["category"] for item in products),
        rounded_uniform_weights(generate.CATEGORIES),
    )
    assert_distribution(
        (item["quantity"] for item in products), rounded_uniform_weights(range(1, 11))
    )
    assert_distribution((item["is_fragile"] for item in products), {True: 1, False: 4})
