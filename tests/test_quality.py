"""Tests that each data quality rule passes and fails at its boundary values."""

from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from ordermill.quality import audits, checks, rules
from ordermill.quality.profile import column_profile
from ordermill.quality.volume import daily_volume_check
from ordermill.schema import REQUIRED_COLUMNS, STAGED_SCHEMA
from ordermill.sources.tables import STAGED_ORDERS
from tests.support import NOON, make_dataframe, order, staged, collect_tuples


def get_failed_checks(df, minimum_rows=1) -> set[tuple]:
    report = checks.quality_report(df, checks.standard_checks(minimum_rows)).collect()
    assert len(report) == 14
    assert {check.verdict for check in report} == {
        all(check.passed for check in report)
    }
    return {
        (check.rule, check.column_name, check.observed)
        for check in report
        if not check.passed
    }


def test_minimum_row_count_is_inclusive(spark):
    orders_df = make_dataframe(spark, map(order, range(1_000)))
    assert get_failed_checks(orders_df, checks.MINIMUM_ROWS) == set()
    assert get_failed_checks(orders_df.filter("order_id > 0"), checks.MINIMUM_ROWS) == {
        ("min_rows", "*", 999)
    }


def test_all_null_row_fails_only_not_null_checks(spark):
    assert get_failed_checks(make_dataframe(spark, [{}])) == {
        ("not_null", column, 1) for column in REQUIRED_COLUMNS
    }


def test_range_checks_count_rows_and_status_check_counts_distinct_values(spark):
    amount_rows = [
        order(1, order_amount=amount) for amount in ("0.00", "-0.01", "-0.01")
    ]
    rating_rows = [order(1, customer_rating=rating) for rating in (None, 0, 1, 5, 6)]
    status_rows = [
        order(1, order_status=status)
        for status in ("Shipped", "Shipped", "shipped ", "", "shipped")
    ]
    assert get_failed_checks(
        make_dataframe(spark, [*amount_rows, *rating_rows, *status_rows])
    ) == {
        ("non_negative", "order_amount", 2),
        ("range", "customer_rating", 2),
        ("allowed_values", "order_status", 3),
    }


@pytest.mark.parametrize(
    ("column", "fits", "too_wide"),
    [
        ("customer_name", "🌿" * 100, "x" * 100 + " "),
        ("order_status", "é" * 20, "é" * 21),
        ("order_amount", "9999999999.99", "-10000000000.00"),
    ],
)
def test_type_limits(spark, column, fits, too_wide):
    rows = [
        staged(stage_id, 1, **{column: value})
        for stage_id, value in enumerate((fits, too_wide, None))
    ]
    violations_df = rules.violating_rows(
        make_dataframe(spark, rows, STAGED_SCHEMA), rules.type_limits(), ["stage_id"]
    )
    assert collect_tuples(violations_df) == [(1, "type_limit", column)]


def test_custom_rule_is_reported_with_standard_checks(spark):
    custom_rule = rules.Rule(
        "well_rated", col("customer_rating") >= 4, "customer_rating"
    )
    orders_df = make_dataframe(
        spark, [order(1, customer_rating=rating) for rating in (None, None, 3, 4)]
    )
    assert collect_tuples(checks.rule_report(orders_df, [custom_rule])) == [
        ("well_rated", 1, 2, False)
    ]
    report_df = checks.quality_report(
        orders_df, [*checks.standard_checks(1), checks.no_row_breaks(custom_rule)]
    )
    assert collect_tuples(report_df.filter("NOT passed")) == [
        ("well_rated", "customer_rating", 1, False, False)
    ]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_checks_observed_during_write_match_standalone_checks(
    spark, folder, data_dirs, tables
):
    staged_df = STAGED_ORDERS.read(spark, data_dirs[tables])
    standard_checks = checks.standard_checks()
    observed_checks = checks.ObservedChecks(staged_df, standard_checks)
    observed_checks.rows.write.parquet((folder / "copy").path)
    statuses_df = staged_df.select("order_status").distinct()
    assert (
        observed_checks.results(statuses_df)
        == checks.run_checks(staged_df, *standard_checks).collect()
    )


def test_unique_key_ignores_nulls(spark):
    orders_df = make_dataframe(spark, map(order, [None, None, 1, 2, 2, 3, 3, 3]))
    assert collect_tuples(checks.unique_key_report(orders_df)) == [
        ("unique_key", "order_id", 3, 2, False)
    ]


def test_volume_check_flags_missing_and_doubled_days_but_not_weekend_seasonality(spark):
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(70)]
    counts = {day: 2 if day.weekday() > 4 else 30 for day in days} | {
        days[40]: 0,
        days[50]: 60,
    }
    orders_df = make_dataframe(
        spark,
        [
            order(0, order_date=day)
            for day, count in counts.items()
            for _ in range(count)
        ],
    )
    failed_df = (
        daily_volume_check(orders_df, days[-1])
        .filter("NOT passed")
        .orderBy("order_date")
    )
    assert collect_tuples(failed_df) == [
        (days[40], 0, 30, False),
        (days[50], 60, 30, False),
    ]


def test_volume_check_flags_missing_trailing_days(spark):
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(46)]
    orders_df = make_dataframe(
        spark, [order(0, order_date=day) for day in days[:40] for _ in range(20)]
    )
    failed_df = (
        daily_volume_check(orders_df, through=days[-1])
        .filter("NOT passed")
        .orderBy("order_date")
    )
    assert collect_tuples(failed_df) == [(day, 0, 20, False) for day in days[40:]]


def test_profile_distinguishes_values_with_same_string_representation(spark):
    # Both timestamps display as 02:30 in the session time zone on the night daylight saving time ends.
    base_ts = NOON.replace(month=4, day=4, hour=16)
    rows = [
        order(1, promo_codes=["a, b"], created_at=base_ts, delivery_lon=0.0),
        order(
            2,
            promo_codes=["a", "b"],
            created_at=base_ts + timedelta(hours=1),
            delivery_lon=-0.0,
        ),
        order(3, promo_codes=["null"], created_at=base_ts, delivery_lon=float("nan")),
        order(4, promo_codes=[None], created_at=base_ts, delivery_lon=float("nan")),
    ]
    distinct_counts = dict(
        collect_tuples(
            column_profile(make_dataframe(spark, rows)), "column_name", "distinct_count"
        )
    )
    assert (
        distinct_counts["promo_codes"],
        distinct_counts["created_at"],
        distinct_counts["delivery_lon"],
    ) == (4, 2, 2)


def test_key_gaps_at_int64_limits(spark):
    orders_df = make_dataframe(
        spark, map(order, [-(2**63), -(2**63) + 2, -1, 0, 2**63 - 2, 2**63 - 1])
    )
    assert [
        missing_count
        for *_, missing_count in collect_tuples(audits.key_gaps(orders_df))
    ] == [1, 2**63 - 4, 2**63 - 3]


def test_key_gaps_across_power_of_two_block_boundaries(spark):
    boundaries = [sign * 2**bits for sign in (-1, 1) for bits in range(8, 62)]
    keys = sorted(
        {
            boundary + offset
            for i, boundary in enumerate([0, *boundaries])
            for offset in (-1 - i % 3, 0, 2)
        }
    )
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(keys)
        if high - low > 1
    ]
    assert (
        collect_tuples(audits.key_gaps(make_dataframe(spark, map(order, keys))))
        == expected
    )


def test_duplicate_submissions_use_microsecond_precision(spark):
    delays = {1: 0, 2: 0, 3: 600, 4: 1_200.000001, 5: 1_201.5}
    orders = [
        order(
            order_id, created_at=NOON + timedelta(seconds=delay), product_metadata=None
        )
        for order_id, delay in delays.items()
    ]
    duplicates_df = audits.duplicate_submissions(
        make_dataframe(spark, [*orders, order(6)])
    ).orderBy("order_id")
    assert collect_tuples(
        duplicates_df, "order_id", "previous_order_id", "seconds_apart"
    ) == [(2, 1, 0), (3, 2, 600), (5, 4, 1)]
