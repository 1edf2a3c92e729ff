"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import forecast, outcomes
from ordermill.sources.tables import SOURCE_ORDERS

SCORE_FROM = date(2025, 10, 1)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict each recent order's probability of cancellation or refund with a model trained on older orders."""
    return outcomes.cancellation_risk(SOURCE_ORDERS.read(spark, data_dir), score_from)


def rating_model(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict each recent order's rating with a model trained on older orders."""
    return outcomes.predicted_ratings(SOURCE_ORDERS.read(spark, data_dir), score_from)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next four weeks of daily revenue from trend and weekly seasonality, for short-term planning."""
    return forecast.daily_revenue_forecast(SOURCE_ORDERS.read(spark, data_dir))
