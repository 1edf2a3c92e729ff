"""Tests for report sort order and edge cases with manually calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from ordermill.products.sales import category_breakdown
from ordermill.registry import named_queries
from ordermill.reports import daily, figures, revenue, summary
from ordermill.reports.display import render
from ordermill.reports.queries import describe_table
from ordermill.schema import ORDER_SCHEMA
from ordermill.sources import catalog
from ordermill.sources.storage import materialize
from ordermill.sources.tables import SOURCE_ORDERS, STAGED_ORDERS
from tests.support import assert_same_rows, make_dataframe, order, collect_tuples


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("status_counts", ["count"], True),
        ("status_revenue_rating", ["total_revenue"], True),
        ("revenue_by_status", ["total_revenue"], True),
        ("monthly_delivered_revenue", ["yr", "mo"], False),
        ("monthly_rated_trend", ["month"], True),
        ("category_breakdown", ["revenue"], True),
        ("running_revenue", ["order_date"], True),
        ("key_gap_audit", ["gap_start"], False),
    ],
)
def test_row_order(spark, data_dirs, name, columns, descending):
    sort_keys = collect_tuples(
        named_queries()[name](spark, data_dirs["sf0.01"]), *columns
    )
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)


@pytest.mark.parametrize(
    "table", [SOURCE_ORDERS, STAGED_ORDERS], ids=lambda table: table.name
)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_reports_match_on_raw_and_preaggregated_orders(spark, data_dirs, table, tables):
    orders_df = table.read(spark, data_dirs[tables])
    preaggregated_df = materialize(figures.digest(orders_df), "digest")
    for report_fn in (
        summary.row_count,
        summary.status_counts,
        revenue.revenue_by_status,
        revenue.status_revenue_rating,
        revenue.monthly_delivered_revenue,
        revenue.monthly_rated_trend,
        revenue.repeat_spend,
        revenue.repeat_vs_new,
        daily.running_revenue,
    ):
        assert_same_rows(report_fn(preaggregated_df), report_fn(orders_df))


def test_unrated_orders_count_towards_revenue_except_in_rated_trend(spark):
    unrated_orders = [
        order(2, customer_rating=None),
        order(3, customer_rating=None, order_status="pending"),
    ]
    orders_df = make_dataframe(spark, [order(1), *unrated_orders])
    by_status_df = revenue.status_revenue_rating(orders_df)
    assert collect_tuples(by_status_df) == [
        ("delivered", 2, 20, 10, 4.0),
        ("pending", 1, 10, 10, None),
    ]
    assert collect_tuples(revenue.monthly_delivered_revenue(orders_df)) == [
        (2026, 1, 2, 20)
    ]
    assert collect_tuples(revenue.monthly_rated_trend(orders_df)) == [
        ("2026-01", 1, 10, 4.0)
    ]


def test_non_null_promo_array_counts_as_used_and_null_repeat_flag_as_new(spark):
    promo_orders = [
        order(order_id, promo_codes=codes)
        for order_id, codes in enumerate([None, [], [None], ["A"]])
    ]
    report_df = revenue.repeat_vs_new(
        make_dataframe(spark, [*promo_orders, order(9, is_repeat_customer=None)])
    )
    assert sorted(
        collect_tuples(report_df, "customer_type", "orders", "used_promo")
    ) == [("New", 1, 0), ("New", 4, 3)]


def test_mean_amount_rounds_to_six_then_two_decimal_places(spark):
    amount = when(col("id") == 0, 100).otherwise(0).cast("decimal(12,2)")
    orders_df = spark.range(20_001).withColumns(
        {"order_amount": amount, "is_repeat_customer": lit(True)}
    )
    assert collect_tuples(revenue.repeat_spend(orders_df)) == [
        ("true", 20_001, Decimal("0.01"))
    ]


def test_mean_rating_rounds_half_up(spark):
    orders_df = make_dataframe(
        spark,
        [
            order(order_id, customer_rating=2 if order_id == 0 else 1)
            for order_id in range(200)
        ],
    )
    assert collect_tuples(revenue.status_revenue_rating(orders_df), "avg_rating") == [
        (1.01,)
    ]


def test_running_totals_include_dates_beyond_row_limit(spark):
    dates = [date(2026, 1, 1) + timedelta(days=2 * i) for i in range(21)]
    report = collect_tuples(
        daily.running_revenue(
            make_dataframe(spark, [order(0, order_date=day) for day in dates])
        )
    )
    assert (len(report), report[0], report[-1]) == (
        20,
        (dates[-1], 10, 210),
        (dates[1], 10, 20),
    )


def test_category_breakdown_ignores_invalid_quantities_and_null_metadata(spark):
    documents = [
        None,
        "[]",
        *(
            f'{{"category": "a", "quantity": {value}}}'
            for value in ('"3"', 2.5, '"many"')
        ),
    ]
    orders_df = make_dataframe(
        spark,
        [
            order(order_id, product_metadata=raw_json)
            for order_id, raw_json in enumerate(documents)
        ],
    )
    assert collect_tuples(category_breakdown(orders_df)) == [
        ("a", 3, 30, 2.5),
        (None, 1, 10, None),
    ]


@pytest.mark.parametrize("tables", ["sf0.001", "empty"])
def test_describe_table_depends_only_on_schema(spark, data_dirs, tables):
    expected = [
        (position, field.name, field.dataType.simpleString(), None)
        for position, field in enumerate(ORDER_SCHEMA, 1)
    ]
    assert collect_tuples(describe_table(spark, data_dirs[tables])) == expected


def test_describe_includes_column_comments(spark):
    commented_df = spark.range(1).withMetadata("id", {"comment": "Serial key"})
    assert collect_tuples(catalog.describe(commented_df)) == [
        (1, "id", "bigint", "Serial key")
    ]


def test_run_sql_accepts_view_name_and_named_parameters(spark):
    orders_df = make_dataframe(spark, [order(1, customer_name="O'Test"), order(2)])
    result_df = catalog.run_sql(
        orders_df,
        "SELECT order_id FROM sales WHERE customer_name = :who",
        "sales",
        {"who": "O'Test"},
    )
    assert collect_tuples(result_df) == [(1,)]


def test_render_adds_truncation_notice_when_row_limit_is_exceeded(spark):
    df = spark.range(9, 12).withColumn("note", lit(None).cast("string"))
    assert (
        render(df, 2)
        == "id  note\n9   NULL\n10  NULL\n(only the first 2 rows are shown)"
    )
    assert render(df, 3).endswith("11  NULL")
