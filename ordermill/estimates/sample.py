"""Deterministic stratified sampling with exact sample sizes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log1p, signum

from ordermill.functions.draws import RandomDraws
from ordermill.functions.numbers import ceil_div
from ordermill.operators.quantiles import exact_quantiles
from ordermill.operators.skew import Lookup

SAMPLE_FRACTION = Fraction(1, 10)


def stratified_sample(
    orders: DataFrame,
    fraction: Fraction = SAMPLE_FRACTION,
    stratum_col: str = "order_status",
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n * fraction) orders per stratum, with a ``weight`` that scales the sample back up to n.

    Each order ID is hashed to a sample key, and the lowest keys are selected. The threshold is
    computed in two column-pruned scans, so full rows are only filtered, never sorted or shuffled.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The share to draw must be above 0 and at most 1")
    keyed = orders.withColumn(
        "ticket", RandomDraws(col("order_id"), seed).bits("sample")
    )
    thresholds = exact_quantiles(
        keyed,
        stratum_col,
        "ticket",
        _sample_key_bin(fraction),
        {"last_winner": fraction},
    )
    stratum_size = col("group_size")
    sampled = (
        Lookup(thresholds, [stratum_col])
        .join(keyed)
        .filter(col("ticket") <= col("last_winner"))
    )
    return sampled.select(
        *orders.columns,
        (
            stratum_size
            / ceil_div(stratum_size * fraction.numerator, fraction.denominator)
        ).alias("weight")
    )


def _sample_key_bin(fraction: Fraction) -> Column:
    """Assign sample keys to fewer than 100 logarithmic bins that narrow toward the expected threshold.

    Sample keys are uniformly distributed, so the bin containing the threshold has O(sqrt(n)) rows.
    """
    distance = col("ticket") - float(fraction * 2**64 - 2**63)
    return signum(distance) * ceil(log1p(F.abs(distance)))
