"""Tests for named queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ordermill.registry import named_queries
from tests.support import NOON, change, line, order, collect_tuples, write_tables

JAN_5 = date(2026, 1, 5)
JAN_31 = date(2026, 1, 31)
FEB_1 = date(2026, 2, 1)
MAR_10 = date(2026, 3, 10)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return sorted(
            collect_tuples(
                named_queries()[name](spark, write_tables(tmp_path, **tables))
            ),
            key=nulls_first,
        )

    return run_query


def nulls_first(row):
    return [(value is not None, value) for value in row]


def make_customer_order(key, name, order_date, amount, **overrides):
    created_at = NOON + (order_date - NOON.date())
    return order(
        key,
        customer_name=name,
        order_date=order_date,
        created_at=created_at,
        order_amount=amount,
        **overrides,
    )


def runs(*finished, stopped=()):
    return [
        *({"run": run, "finished_at": NOON} for run in finished),
        *({"run": run} for run in stopped),
    ]


ORDER_HISTORY = [
    make_customer_order(
        4, "Ann", JAN_5, "10.00", is_repeat_customer=True, promo_codes=[]
    ),
    make_customer_order(
        2,
        "Ann",
        MAR_10,
        "20.00",
        order_status="cancelled",
        customer_rating=None,
        shipping_address="Old",
    ),
    make_customer_order(
        3, "Ann", MAR_10, "0.01", shipping_address="New", is_repeat_customer=True
    ),
    make_customer_order(1, "ann", JAN_31, "5.00", promo_codes=["X"]),
    make_customer_order(
        5, "ann", FEB_1, "7.00", order_status="shipped", shipping_address="Away"
    ),
    make_customer_order(
        6, "", FEB_1, "0.02", order_status="pending", shipping_address=""
    ),
]


def test_summary_and_profile(run):
    # 42.03 / 6 = 7.005, which rounds away from zero.
    summary = (6, 3, Decimal("7.01"), JAN_5, MAR_10)
    assert run("table_summary", source_orders=ORDER_HISTORY) == [summary]
    assert run("table_profile", source_orders=ORDER_HISTORY) == [(*summary, 1, 2, 4)]
    assert run("table_profile") == [(0, 0, None, None, None, 0, 0, 0)]


def test_customer_lifetime(run):
    assert run("customer_lifetime", source_orders=ORDER_HISTORY) == [
        ("", 1, 0, FEB_1, FEB_1, None, ""),
        ("Ann", 3, Decimal("10.01"), JAN_5, MAR_10, 64, "New"),
        ("ann", 2, 12, JAN_31, FEB_1, 1, "Away"),
    ]


def test_cohort_retention(run):
    assert run("cohort_retention", source_orders=ORDER_HISTORY) == [
        ("2026-01", 0, 2, 2, 15, 1.0),
        ("2026-01", 1, 2, 1, 7, 0.5),
        ("2026-01", 2, 2, 1, Decimal("20.01"), 0.5),
        ("2026-02", 0, 1, 1, Decimal("0.02"), 1.0),
    ]


def test_repeat_flag_audit(run):
    assert run("repeat_flag_audit", source_orders=ORDER_HISTORY) == [
        ("2026-01", False, False, 1, 5),
        ("2026-01", True, False, 1, 10),
        ("2026-02", False, False, 1, Decimal("0.02")),
        ("2026-02", False, True, 1, 7),
        ("2026-03", False, True, 1, 20),
        ("2026-03", True, True, 1, Decimal("0.01")),
    ]


def test_snapshot_readback(run):
    snapshot_rows = [
        order(7, run="a"),
        order(3, run="a", order_status="pending"),
        order(9, run="a"),
        order(1, run="unlisted"),
    ]
    assert run(
        "snapshot_readback",
        order_snapshots=snapshot_rows,
        extract_runs=runs("a", "b", stopped=["c"]),
    ) == [
        ("a", True, 3, 2, 30, 3, 9),
        ("b", True, 0, 0, 0, None, None),
        ("c", False, 0, 0, 0, None, None),
        ("unlisted", False, 1, 1, 10, 1, 1),
    ]


def test_load_extract_report_job(run):
    lines = [
        line(1, order_amount="1.005", is_repeat_customer=True),
        line(
            2,
            order_amount="2.004",
            is_repeat_customer=True,
            omitted=["is_repeat_customer"],
            customer_name="Bo",
        ),
        line(3, batch_id=2, order_status="pending"),
        line(4, batch_id=2, customer_rating=0),
        line(5, batch_id=3, order_status="shipped"),
    ]
    assert run("load_extract_report_job", order_inserts=lines) == [
        ("delivered", 2, Decimal("3.01"), 2, 1, False),
        ("shipped", 1, 10, 1, 0, False),
    ]


def test_reused_references(run):
    orders = [
        order(key, order_uuid="same", order_amount=amount)
        for key, amount in {8: 1, 2: 20, 5: 300}.items()
    ]
    assert run("reused_references", source_orders=[*orders, order(1)]) == [
        ("same", 3, 2, 8, 301)
    ]


def test_amount_outliers(run):
    # Q1 and Q3 are the third and seventh of the nine amounts (100 and 110), so the outlier bounds are 70 and 140.
    amounts = ["69.99", 70, 100, 101, 102, 103, 110, 140, "140.01"]
    orders = [order(key, order_amount=amount) for key, amount in enumerate(amounts)]
    assert run(
        "amount_outliers",
        source_orders=[*orders, order(20, order_amount=9000, product_metadata=None)],
    ) == [
        (0, "tools", Decimal("69.99"), 100, 110),
        (8, "tools", Decimal("140.01"), 100, 110),
    ]


def test_promo_code_revenue(run):
    orders = [
        order(1, promo_codes=[" a ", "A", None, ""]),
        order(2, promo_codes=["a", "é"], order_status="refunded"),
        order(3, promo_codes=["b", "A"], customer_name="Bo", order_amount=5),
    ]
    revenue_by_code = run("promo_code_revenue", source_orders=orders)
    assert revenue_by_code == [("A", 3, 2, 2, 15), ("B", 1, 1, 1, 5), ("é", 1, 1, 1, 0)]


def test_revenue_moving_average(run):
    orders = [
        make_customer_order(days, "Ann", JAN_5 + days * DAY, amount)
        for days, amount in {0: 7, 6: 14, 364: 70}.items()
    ]
    daily_metrics = [
        row[1:] for row in run("revenue_moving_average", source_orders=orders)
    ]
    assert len(daily_metrics) == 365
    assert daily_metrics[:8] == [
        (7, None, None),
        *[(0, None, None)] * 5,
        (14, 3.0, None),
        (0, 2.0, None),
    ]
    assert daily_metrics[-2:] == [(0, 0.0, None), (70, 10.0, 7)]


def test_revenue_cube(run):
    orders = [
        make_customer_order(1, "Ann", JAN_5, 1),
        make_customer_order(2, "Ann", FEB_1, 2, product_metadata=None),
    ]
    assert run("revenue_cube", source_orders=orders) == [
        (0, "2026-01", "delivered", "tools", 1, 1, 1),
        (0, "2026-02", "delivered", None, 1, 2, 1),
        (1, "2026-01", "delivered", None, 1, 1, 1),
        (1, "2026-02", "delivered", None, 1, 2, 1),
        (2, "2026-01", None, "tools", 1, 1, 1),
        (2, "2026-02", None, None, 1, 2, 1),
        (3, "2026-01", None, None, 1, 1, 1),
        (3, "2026-02", None, None, 1, 2, 1),
        (4, None, "delivered", None, 1, 2, 1),
        (4, None, "delivered", "tools", 1, 1, 1),
        (5, None, "delivered", None, 2, 3, 1),
        (6, None, None, None, 1, 2, 1),
        (6, None, None, "tools", 1, 1, 1),
        (7, None, None, None, 2, 3, 1),
    ]


def test_numeric_categories_preserve_original_json_text(run):
    numbers = [
        "-0.0001",
        "0.12345678901234567890123",
        "1.50",
        "12345678.5",
        "17",
        "1e2",
    ]
    documents = (f'{{"category" : {text}, "sku": {text}}}' for text in numbers)
    orders = [
        order(key, product_metadata=document) for key, document in enumerate(documents)
    ]
    assert [
        row[0] for row in run("category_breakdown", source_orders=orders)
    ] == numbers
    assert [row[1:3] for row in run("product_flatten", source_orders=orders)] == [
        (text, text) for text in numbers
    ]
    assert [
        row[3] for row in run("revenue_cube", source_orders=orders) if row[0] == 0
    ] == numbers


def test_product_schema_census(run):
    documents = {
        JAN_5: '{"a": 1, "b": {"c": 2}}',
        JAN_31: '{"a": "1"}',
        FEB_1: '{"a": 2.5, "b": null}',
        MAR_10: "[1]",
    }
    orders = [
        order(day.day, order_date=day, product_metadata=text)
        for day, text in documents.items()
    ]
    assert run(
        "product_schema_census",
        source_orders=[*orders, order(99, product_metadata="{}")],
    ) == [
        (None, "array", 1, MAR_10, MAR_10),
        ("a", "number", 2, JAN_5, FEB_1),
        ("a", "string", 1, JAN_31, JAN_31),
        ("b", "null", 1, FEB_1, FEB_1),
        ("b", "object", 1, JAN_5, JAN_5),
    ]


def test_restatement_and_drift(run):
    snapshot_rows = [
        order(1, run="a", order_date=JAN_5),
        order(1, run="b", order_amount=999),
        order(
            1, run="c", order_date=JAN_5, order_status="refunded", customer_rating=None
        ),
        *(
            order(key, run="c", order_date=FEB_1, customer_rating=None)
            for key in (2, 3, 4)
        ),
    ]
    tables = {
        "order_snapshots": snapshot_rows,
        "extract_runs": runs("a", "c", stopped=["b"]),
    }
    assert run("revenue_restatement", **tables) == [
        ("a", "2026-01", 1, 10, None, None),
        ("c", "2026-01", 0, 0, -1, -10),
        ("c", "2026-02", 3, 30, 3, 30),
    ]
    assert run("snapshot_drift", **tables) == [
        ("c", "customer_name", "a", 0.0, 0, 0),
        ("c", "customer_rating", "a", 1.0, 1, 1),
        ("c", "delivery_window", "a", 0.0, 0, 0),
        ("c", "is_repeat_customer", "a", 0.0, 0, 0),
        ("c", "order_status", "a", 0.25, 1, 0),
    ]


def test_look_back_tradeoff(run):
    def make_order(key, age_days, amount):
        return order(key, created_at=NOON - age_days * DAY, order_amount=amount)

    # Order 2 was repriced, 3 was deleted, 4 arrived late, and 5 is new.
    snapshot_rows = [
        {**row, "run": "a"}
        for row in (make_order(1, 0, 1), make_order(2, 40, 20), make_order(3, 2, 300))
    ]
    source_rows = [
        make_order(1, 0, 1),
        make_order(2, 40, 25),
        make_order(4, 3, 4000),
        make_order(5, -1, 7),
    ]
    assert run(
        "look_back_tradeoff",
        source_orders=source_rows,
        order_snapshots=snapshot_rows,
        extract_runs=runs("a"),
    ) == [
        (0, 1, 1, 1, 1, 300 - 4000 - 5),
        (1, 2, 1, 1, 1, 300 - 4000 - 5),
        (7, 3, 0, 1, 1, 300 - 5),
        (30, 3, 0, 1, 1, 300 - 5),
        (90, 4, 0, 0, 1, 300),
        (365, 4, 0, 0, 1, 300),
    ]


def test_change_feed_audit(run):
    def make_delayed_change(change_id, order_id, hours, delay):
        return {
            **change(change_id, "update", order_id, hours),
            "received_at": NOON + hours * HOUR + delay,
        }

    changes = [
        make_delayed_change(1, 1, 0, HOUR),
        make_delayed_change(1, 1, 0, HOUR),
        make_delayed_change(2, 2, 11, 2 * HOUR + SECOND / 2),
    ]
    assert run(
        "change_feed_audit",
        order_changes=[*changes, make_delayed_change(3, 2, 12, SECOND)],
    ) == [
        (NOON.date(), 2, 1, 1, 7200, 1),
        (NOON.date() + DAY, 1, 0, 0, 1, 0),
    ]


def test_customer_identity_groups(run):
    customer_addresses = [
        ("C", "y"),
        ("B", "x"),
        ("B", "y"),
        ("A", "x"),
        ("A", ""),
        ("D", ""),
        ("D", "z"),
        ("E", "X"),
    ]
    customer_addresses += [
        ("Guest Checkout", "z"),
        ("Guest Checkout", "x"),
        ("", "z"),
        ("", "x"),
    ]
    orders = [
        order(key, customer_name=name, shipping_address=address)
        for key, (name, address) in enumerate(customer_addresses)
    ]
    assert run("customer_identity_groups", source_orders=orders) == [
        ("A", 0, 3, 5),
        ("B", 0, 3, 5),
        ("C", 0, 3, 5),
        ("D", 5, 1, 2),
        ("E", 7, 1, 1),
    ]


def test_revenue_by_region(run):
    addresses = [
        "1 A St, nt 0800  ",
        "2 B St, NT 0800",
        "3 C St, NT 0800\n",
        "4 D St NT 0800",
        "5 E St, ABCD 1234",
    ]
    orders = [
        order(key, shipping_address=text, customer_name=f"n{key // 2}")
        for key, text in enumerate(addresses)
    ]
    assert run(
        "revenue_by_region", source_orders=[*orders, order(9, order_status="pending")]
    ) == [
        (None, None, 3, 2, 30),
        ("NT", "0800", 2, 1, 20),
    ]


def test_fulfilment_times_include_only_new_orders_and_are_never_negative(run):
    events = [
        (1, "insert", 0, "pending"),
        (1, "update", 6, "shipped"),
        (1, "update", 30, "delivered"),
        (2, "insert", 1, "pending"),
        (2, "update", 11, "delivered"),
        # An update timestamped before its insert (clock skew), followed by a cancellation.
        (3, "insert", 2, "pending"),
        (3, "update", 1, "shipped"),
        (3, "update", 3, "cancelled"),
        # Two reinserted orders: 4 appears earlier in the change feed, and 5 is already in the source table.
        (4, "update", 0, "delivered"),
        (4, "delete", 1, None),
        (4, "insert", 48, "delivered"),
        (5, "insert", 0, "delivered"),
    ]
    changes = [
        change(change_id, op, key, hours, order_status=status)
        for change_id, (key, op, hours, status) in enumerate(events)
    ]
    assert run(
        "fulfilment_times", order_changes=changes * 2, source_orders=[order(5)]
    ) == [(NOON.date(), 3, 2, 2, 1, (6 + 10) / 2, (30 + 10) / 2)]


def test_snapshot_diff_compares_values_exactly(run):
    nan = float("nan")
    value_pairs = {
        1: (
            {"delivery_lat": nan, "delivery_lon": 0.0},
            {"delivery_lat": nan, "delivery_lon": -0.0},
        ),
        2: ({"promo_codes": None}, {"promo_codes": []}),
        3: (
            {"promo_codes": ["A", None]},
            {"promo_codes": [None, "A"], "order_amount": 12},
        ),
        4: ({"created_at": NOON}, {"created_at": NOON + timedelta(microseconds=1)}),
        5: ({"delivery_lon": nan}, {"delivery_lon": None}),
    }
    snapshot_rows = [
        order(6, run="a"),
        *(order(key, run="a", **old) for key, (old, _) in value_pairs.items()),
    ]
    source_rows = [
        order(7),
        *(order(key, **new) for key, (_, new) in value_pairs.items()),
    ]
    assert run(
        "snapshot_diff",
        source_orders=source_rows,
        order_snapshots=snapshot_rows,
        extract_runs=runs("a"),
    ) == [
        (2, "changed", ["promo_codes"], 0),
        (3, "changed", ["order_amount", "promo_codes"], 2),
        (4, "changed", ["created_at"], 0),
        (5, "changed", ["delivery_lon"], 0),
        (6, "removed", [], -10),
        (7, "added", [], 10),
    ]
