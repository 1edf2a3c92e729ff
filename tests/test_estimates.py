"""Estimates match brute-force results within their stated error bounds."""

import math
from bisect import bisect_left
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.estimates import sample
from ordermill.sources.storage import materialize
from ordermill.sources.tables import SOURCE_ORDERS
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty", "crowded"])
def orders(request, spark, data_dirs):
    if request.param != "crowded":
        return SOURCE_ORDERS.read(spark, data_dirs[request.param])
    # Name and amount cardinalities exceed every sketch's capacity. Names are skewed: one has a third of the rows.
    column_exprs = {
        "order_id": "id * id",
        "customer_name": """CASE WHEN id % 3 = 0 THEN '' WHEN id % 600 IN (1, 2, 4) THEN 'just heavy'
            WHEN id % 753 IN (7, 8, 10) THEN 'just light' ELSE string(id) END""",
        "order_amount": "CAST(pow(pmod(xxhash64(id), 10000), 2) / 100 AS decimal(12,2))",
        "order_date": "date_add(DATE '2025-11-20', int(id / 2000))",
        "order_status": "if(id % 50 = 0, 'refunded', 'delivered')",
    }
    df = spark.range(180_000).select(
        *(F.expr(expr).alias(name) for name, expr in column_exprs.items())
    )
    return materialize(df, "crowded")


def test_stratified_sample_has_exact_size_and_preserves_distribution(orders):
    sample_df = sample.stratified_sample(orders)
    assert sample_df.drop("weight").exceptAll(orders).isEmpty()
    all_rows = records(orders)
    sample_rows = records(sample_df)
    for status, stratum_size in Counter(
        row["order_status"] for row in all_rows
    ).items():
        sample_size = math.ceil(stratum_size / 10)
        assert [
            row["weight"] for row in sample_rows if row["order_status"] == status
        ] == [stratum_size / sample_size] * sample_size
        for column in ("order_id", "order_date", "order_amount"):
            stratum = sorted(
                row[column] for row in all_rows if row["order_status"] == status
            )
            sampled = sorted(
                row[column] for row in sample_rows if row["order_status"] == status
            )
            cdf_diffs = (
                abs(
                    bisect_left(sampled, x) / sample_size
                    - bisect_left(stratum, x) / stratum_size
                )
                for x in stratum
            )
            assert max(cdf_diffs) <= 3 / math.sqrt(sample_size)


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, data_dirs):
    orders = SOURCE_ORDERS.read(spark, data_dirs["sf0.01"])
    sample_df = sample.stratified_sample(orders, seed=1)
    assert_same_rows(
        sample.stratified_sample(orders.repartition(5, "created_at"), seed=1), sample_df
    )
    assert (
        sample.stratified_sample(orders, seed=2).intersect(sample_df).count()
        < sample_df.count() / 5
    )
