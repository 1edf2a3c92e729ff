"""Predict the outcomes of recent orders with models trained on earlier orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    greatest,
    isnotnull,
    lit,
    log1p,
    rint,
    when,
)

from ordermill.functions.documents import extract_json_fields, parse_boolean
from ordermill.functions.numbers import clamp
from ordermill.models.linear import fit_linear
from ordermill.schema import (
    DEFAULT_DELIVERY_WINDOW,
    DELIVERY_WINDOWS,
    GUEST_NAME,
    LOST_STATUSES,
    MAX_RATING,
    MIN_RATING,
)

_CONTEXT_FEATURES = ("window_days", "fragile", "guest")
_MIN_PROBABILITY = 1e-6


def cancellation_risk(orders: DataFrame, score_from: date) -> DataFrame:
    """Return the ``lost`` label and its predicted probability for each order dated ``score_from`` or later.

    The probability comes from a logistic regression trained on earlier orders, using only features
    available when an order is placed.
    """
    features = _with_features(orders).withColumn(
        "lost", col("order_status").isin(*LOST_STATUSES)
    )
    is_training = col("order_date") < score_from
    feature_tiers = [("log_amount", "repeat"), _CONTEXT_FEATURES, ("category",)]
    model = fit_linear(
        features.filter(is_training), "order_id", "lost", "binomial", feature_tiers
    )
    risk = _clip_estimate(model.expectation, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return model.with_levels(features.filter(~is_training)).select(
        "order_id", "lost", risk.alias("risk")
    )


def predicted_ratings(orders: DataFrame, score_from: date) -> DataFrame:
    """Predict a rating for each order dated ``score_from`` or later, rated or not, by training on earlier orders."""
    status_repeat_cross = concat_ws(":", "order_status", col("repeat").cast("string"))
    features = _with_features(orders).withColumn("standing", status_repeat_cross)
    is_training = col("order_date") < score_from
    feature_tiers = [("standing",), _CONTEXT_FEATURES, ("category", "log_amount")]
    rated_orders = features.filter(is_training & isnotnull("customer_rating"))
    model = fit_linear(
        rated_orders, "order_id", "customer_rating", "gaussian", feature_tiers
    )
    prediction = _clip_estimate(model.expectation, MIN_RATING, MAX_RATING).alias(
        "predicted_rating"
    )
    return model.with_levels(features.filter(~is_training)).select(
        "order_id", "customer_rating", prediction
    )


def _with_features(orders: DataFrame) -> DataFrame:
    """Add the feature columns, imputing neutral defaults for missing and malformed values."""
    is_standard_window = col("delivery_window").isin(*DELIVERY_WINDOWS)
    delivery_window = when(is_standard_window, col("delivery_window")).otherwise(
        DEFAULT_DELIVERY_WINDOW
    )
    feature_exprs = {
        "log_amount": rint(log1p(greatest("order_amount", lit(0))) * 20) / 20,
        "repeat": col("is_repeat_customer").eqNullSafe(True),
        "window_days": array_position(lit(list(DELIVERY_WINDOWS)), delivery_window),
        "fragile": parse_boolean(col("is_fragile")).eqNullSafe(True),
        "guest": col("customer_name").eqNullSafe(GUEST_NAME),
    }
    return orders.select(
        "*", extract_json_fields("product_metadata", "category", "is_fragile")
    ).withColumns(feature_exprs)


def _clip_estimate(estimate: Column | None, lower: float, upper: float) -> Column:
    """Clip an estimate to ``[lower, upper]``, or return the midpoint if there was no training data."""
    if estimate is None:
        return lit((lower + upper) / 2)
    return clamp(estimate, lower, upper)
