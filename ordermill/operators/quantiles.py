"""Exact per-group quantiles, without a full sort or shuffling a whole group to one task."""

import operator
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ordermill.functions.numbers import ceil_div
from ordermill.operators.skew import Lookup


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    bin_expr: Column,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with ``group_size`` and, for each named quantile q, the value at rank ceil(n * q).

    The first scan builds a histogram to locate the bin containing each target rank. The second counts
    the rows per distinct value in those bins only. ``value_col`` must be non-null. ``bin_expr`` must be
    non-decreasing in ``value_col``, and must bound both the number of bins and the distinct values per bin.
    """
    binned_df = df.select(group_col, value_col, bin_expr.alias("_bin"))
    ranks = {
        name: ceil_div(col("group_size") * quantile.numerator, quantile.denominator)
        for name, quantile in quantiles.items()
    }
    group_window = Window.partitionBy(group_col)
    histogram_df = (
        binned_df.groupBy(group_col, "_bin")
        .count()
        .withColumn(
            "_before", F.sum("count").over(group_window.orderBy("_bin")) - col("count")
        )
        .withColumn("group_size", F.sum("count").over(group_window))
    )
    contains_rank = (
        (rank - col("_before")).between(1, col("count")) for rank in ranks.values()
    )
    target_bins_df = histogram_df.filter(reduce(operator.or_, contains_rank)).drop(
        "count"
    )

    bin_window = Window.partitionBy(group_col, "_bin").orderBy(value_col)
    return (
        Lookup(target_bins_df, [group_col, "_bin"])
        .join(binned_df)
        .groupBy(group_col, "group_size", "_bin", "_before", value_col)
        .count()
        .withColumn("_through", col("_before") + F.sum("count").over(bin_window))
        .groupBy(group_col, "group_size")
        .agg(
            *(
                F.min(when(col("_through") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
