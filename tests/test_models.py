"""Tests for holdout accuracy against NumPy baseline models and for target leakage."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ordermill.loading.defaults import with_surrogate_keys
from ordermill.loading.generate import generate_orders
from ordermill.models.forecast import daily_revenue_forecast
from ordermill.models.outcomes import cancellation_risk, predicted_ratings
from ordermill.models.queries import SCORE_FROM
from ordermill.schema import LOST_STATUSES
from ordermill.sources.storage import materialize
from ordermill.sources.tables import SOURCE_ORDERS
from tests.support import (
    assert_same_rows,
    make_dataframe,
    order,
    records,
    collect_tuples,
)

TRAINING_DATE = SCORE_FROM - timedelta(days=1)

# (dataset, maximum allowed ratio of model error to baseline error)
ACCURACY_CASES = [("sf0.1", 0.995), ("sf0.01", 1.01), ("pure noise", 1.01)]


def read_source_orders(spark, data_dirs, tables):
    if tables == "pure noise":
        return materialize(
            with_surrogate_keys(generate_orders(spark, 2_400, date(2026, 10, 1))),
            "noise",
        )
    return SOURCE_ORDERS.read(spark, data_dirs[tables])


def split(orders_df) -> tuple[list[dict], list[dict]]:
    rows = records(orders_df)
    return [row for row in rows if row["order_date"] <= TRAINING_DATE], [
        row for row in rows if row["order_date"] > TRAINING_DATE
    ]


@pytest.mark.parametrize(("tables", "allowed"), ACCURACY_CASES)
def test_risk_log_loss_meets_logistic_regression_baseline(
    spark, data_dirs, tables, allowed
):
    def build_features_and_labels(rows):
        features = [
            (1, np.log1p(float(row["order_amount"])), row["is_repeat_customer"])
            for row in rows
        ]
        return np.array(features), np.array(
            [row["order_status"] in LOST_STATUSES for row in rows]
        )

    orders_df = read_source_orders(spark, data_dirs, tables)
    train_rows, test_rows = split(orders_df)
    features, labels = build_features_and_labels(train_rows)
    weights = np.zeros(3)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )

    features, labels = build_features_and_labels(test_rows)
    scores_by_order = {
        order_id: rest
        for order_id, *rest in collect_tuples(cancellation_risk(orders_df, SCORE_FROM))
    }
    reported_labels, risk = map(
        np.array, zip(*(scores_by_order.pop(row["order_id"]) for row in test_rows))
    )
    assert not scores_by_order and (reported_labels == labels).all()
    model_loss, baseline_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean()
        for p in (risk, 1 / (1 + np.exp(-features @ weights)))
    )
    assert model_loss <= allowed * baseline_loss


@pytest.mark.parametrize(("tables", "allowed"), ACCURACY_CASES)
def test_rating_rmse_meets_group_mean_baseline(spark, data_dirs, tables, allowed):
    orders_df = read_source_orders(spark, data_dirs, tables)
    train_rows, test_rows = split(orders_df)
    ratings_by_group = defaultdict(list)
    for row in train_rows:
        ratings_by_group[row["order_status"], row["is_repeat_customer"]] += filter(
            None, [row["customer_rating"]]
        )
    global_mean = fmean(
        rating for ratings in ratings_by_group.values() for rating in ratings
    )
    group_means = {
        group: fmean(ratings) for group, ratings in ratings_by_group.items() if ratings
    }

    predictions = dict(
        collect_tuples(
            predicted_ratings(orders_df, SCORE_FROM), "order_id", "predicted_rating"
        )
    )
    assert sorted(predictions) == sorted(row["order_id"] for row in test_rows)
    rated_rows = [row for row in test_rows if row["customer_rating"]]
    model_mse = fmean(
        (predictions[row["order_id"]] - row["customer_rating"]) ** 2
        for row in rated_rows
    )
    baseline_mse = fmean(
        (
            group_means.get(
                (row["order_status"], row["is_repeat_customer"]), global_mean
            )
            - row["customer_rating"]
        )
        ** 2
        for row in rated_rows
    )
    assert model_mse**0.5 <= allowed * baseline_mse**0.5


def test_holdout_labels_do_not_leak_into_predictions(spark, data_dirs):
    orders_df = SOURCE_ORDERS.read(spark, data_dirs["awkward"])

    def override_holdout_columns(**overrides):
        is_holdout = col("order_date") > TRAINING_DATE
        column_exprs = {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
        return orders_df.withColumns(column_exprs)

    refunded_df = override_holdout_columns(order_status="refunded", customer_rating=1)
    risk_dfs = [cancellation_risk(df, SCORE_FROM) for df in (orders_df, refunded_df)]
    assert_same_rows(*(scored_df.drop("lost") for scored_df in risk_dfs))
    assert all(0 < risk < 1 for (risk,) in collect_tuples(risk_dfs[0], "risk"))
    rating_dfs = [
        predicted_ratings(df, SCORE_FROM)
        for df in (orders_df, override_holdout_columns(customer_rating=1))
    ]
    assert_same_rows(*(scored_df.drop("customer_rating") for scored_df in rating_dfs))
    assert all(
        1 <= rating <= 5
        for (rating,) in collect_tuples(rating_dfs[0], "predicted_rating")
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [order(1)],
        [order(1), order(2, order_status="cancelled", customer_rating=1)],
        [
            order(1),
            order(
                2, order_status="cancelled", customer_rating=1, order_amount="900.00"
            ),
        ]
        * 40,
    ],
    ids=["none", "one outcome", "equal inputs", "separable"],
)
def test_scores_every_order_with_degenerate_training_data(spark, history):
    outlier_order = order(
        9,
        order_amount="9999999999.99",
        product_metadata="{",
        delivery_window="?",
        order_status="pending",
    )
    orders_df = make_dataframe(
        spark,
        [
            *({**row, "order_date": TRAINING_DATE} for row in history),
            outlier_order,
            {"order_date": SCORE_FROM},
        ],
    )
    assert [
        0 < risk < 1
        for (risk,) in collect_tuples(cancellation_risk(orders_df, SCORE_FROM), "risk")
    ] == [True, True]
    ratings = collect_tuples(
        predicted_ratings(orders_df, SCORE_FROM), "predicted_rating"
    )
    assert [1 <= rating <= 5 for (rating,) in ratings] == [True, True]


def test_fortieth_most_frequent_category_affects_predictions(spark):
    def make_category_order(order_id, category, **overrides):
        return order(
            order_id, product_metadata=f'{{"category": "c{category}"}}', **overrides
        )

    history = []
    for category in range(1, 46):
        for i in range(90 - category):
            is_cancelled = (i % 10 == 0) != (category == 40)
            outcome = {
                "order_status": "cancelled" if is_cancelled else "delivered",
                "customer_rating": 1 if is_cancelled else 5,
            }
            history.append(
                make_category_order(
                    len(history), category, order_date=TRAINING_DATE, **outcome
                )
            )
    orders_df = make_dataframe(
        spark, [*history, make_category_order(-39, 39), make_category_order(-40, 40)]
    )
    risk_by_order = dict(
        collect_tuples(cancellation_risk(orders_df, SCORE_FROM), "order_id", "risk")
    )
    assert risk_by_order[-39] < 0.2 < 0.7 < risk_by_order[-40]
    ratings_df = predicted_ratings(
        orders_df.withColumn("order_status", lit("delivered")), SCORE_FROM
    )
    rating_by_order = dict(collect_tuples(ratings_df, "order_id", "predicted_rating"))
    assert rating_by_order[-40] < 2.5 < 4 < rating_by_order[-39]


def test_forecast_matches_least_squares_fit_with_missing_days_zero_filled(spark):
    amounts = {
        day: 500 - 7 * day + 40 * (day % 7) + day % 5
        for day in range(45)
        if day % 11 != 3
    }
    daily_orders = (
        order(0, order_date=TRAINING_DATE + timedelta(day), order_amount=amount)
        for day, amount in amounts.items()
    )
    orders_df = make_dataframe(spark, daily_orders)
    design_matrix = np.array(
        [
            [day, *(day % 7 == weekday for weekday in range(7))]
            for day in range(45 + 28)
        ],
        float,
    )
    coefficients = np.linalg.lstsq(
        design_matrix[:45], [amounts.get(day, 0) for day in range(45)]
    )[0]
    dates, predictions = zip(*collect_tuples(daily_revenue_forecast(orders_df)))
    assert dates == tuple(TRAINING_DATE + timedelta(day) for day in range(45, 45 + 28))
    assert np.allclose(predictions, design_matrix[45:] @ coefficients)


@pytest.mark.parametrize(("days", "forecast_rows"), [(1, 0), (13, 0), (14, 28)])
def test_forecast_requires_two_weeks_of_history(spark, days, forecast_rows):
    orders_df = make_dataframe(
        spark,
        [order(0, order_date=TRAINING_DATE + timedelta(day)) for day in (0, days - 1)],
    )
    assert daily_revenue_forecast(orders_df).count() == forecast_rows
