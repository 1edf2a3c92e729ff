"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from ordermill.operators.kmeans import Point, fit_centres, with_nearest_cluster
from ordermill.operators.ordered import with_row_number
from ordermill.sources.storage import materialize

NUM_SEGMENTS = 5
TOLERANCE = 0.005


def segment_customers(orders: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each customer's days since last order, order count, spend and k-means segment, numbered from 1.

    Recency, log order count and log spend are standardised. Centroids are initialised from equal-sized
    recency buckets, so within-cluster variance never exceeds that of this baseline. Segment 1 is
    the most recently active.
    """
    activity = orders.groupBy("customer_name").agg(
        F.max("order_date").alias("last_order"),
        count("*").alias("orders"),
        F.sum("order_amount").alias("spend"),
    )
    customers = materialize(activity, "customer-activity")
    as_of_date, num_customers = customers.agg(F.max("last_order"), count("*")).first()
    customers = customers.withColumn(
        "recency_days", datediff(lit(as_of_date), "last_order")
    )

    features = {
        "recency": col("recency_days"),
        "frequency": ln("orders"),
        "value": log1p("spend"),
    }
    points = customers.withColumns(_standardise_features(customers, features))
    feature_cols = list(features)
    initial_centroids = _init_centroids_by_recency(
        points, feature_cols, num_customers, num_segments
    )
    centroids = sorted(
        fit_centres(
            points.select(*feature_cols),
            initial_centroids,
            num_segments,
            TOLERANCE,
            cell_size=0.25,
        )
    )
    return with_nearest_cluster(points, feature_cols, centroids).select(
        "customer_name",
        "recency_days",
        "orders",
        "spend",
        col("cluster").alias("segment"),
    )


def _standardise_features(
    df: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(
            struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
            for value in features.values()
        )
    ).first()
    return {
        name: (value - mean) / stddev if has_variance else lit(0.0)
        for (name, value), (mean, stddev, has_variance) in zip(
            features.items(), stats, strict=True
        )
    }


def _init_centroids_by_recency(
    points: DataFrame, feature_cols: list[str], num_points: int, num_buckets: int
) -> list[Point]:
    """Return the means of equal-sized buckets ordered by recency and name. Earlier buckets take any remainder."""
    bucket_size, remainder = divmod(num_points, num_buckets)
    upper_bounds = (
        bucket_size * i + min(i, remainder) for i in range(1, num_buckets + 1)
    )
    ranked = with_row_number(points, "rank", ["recency_days", "customer_name"])
    bucket = sum((col("rank") > bound).cast("int") for bound in upper_bounds)
    means = (
        ranked.groupBy(bucket.alias("group")).agg(*map(avg, feature_cols)).drop("group")
    )
    return sorted(tuple(row) for row in means.collect())
