"""Generalised linear models with feature selection by Bayesian information criterion (BIC).

The training data is scanned once and aggregated into counts per distinct combination of features and label.
MLlib then fits those weighted rows. Each categorical feature is target-encoded as the smoothed mean label of its
category, so every category has an effect regardless of cardinality, and rare ones have only a small effect.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StringType

from ordermill.operators.skew import Lookup
from ordermill.session import map_concurrently
from ordermill.sources.storage import materialize

# Ridge penalty, roughly in equivalent rows. Keeps the fit solvable with collinear features or separable data.
_PRIOR_ROWS = 0.1
# Target encoding smoothing: each category gets this many pseudo-observations at the global mean.
_LEVEL_PRIOR_ROWS = 10
# Training rows are encoded with out-of-fold means to prevent target leakage.
_FOLDS = 5

Family = Literal["binomial", "gaussian"]


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. ``expectation`` predicts on :meth:`with_levels` output, or is None with no training data."""

    expectation: Column | None
    levels: Sequence[Lookup] = ()

    def with_levels(self, df: DataFrame) -> DataFrame:
        """Join the fitted target encodings of the categorical features onto ``df``."""
        return reduce(
            lambda joined, lookup: lookup.join(joined, "left"), self.levels, df
        )


@dataclass(frozen=True)
class _FitResult:
    """A linear predictor and its BIC (lower is better)."""

    score: Column
    criterion: float


def fit_linear(
    df: DataFrame,
    id_col: str,
    label_col: str,
    family: Family,
    feature_tiers: Sequence[Sequence[str]],
) -> LinearModel:
    """Fit a model for the expected value of ``label_col``, on rows uniquely identified by ``id_col``.

    ``feature_tiers`` lists groups of numeric or string columns. The first tier is always used; later tiers
    are added cumulatively, and the model with the lowest BIC is returned.
    Numeric features must not be null, and should be rounded to reduce their cardinality.
    """
    feature_cols = [name for tier in feature_tiers for name in tier]
    fold = pmod(xxhash64(id_col), lit(_FOLDS)).alias("fold")
    aggregated = materialize(
        df.groupBy(
            *feature_cols, fold, col(label_col).cast("double").alias("label")
        ).count(),
        "training",
    )
    row_count, label_sum, label_varies = aggregated.agg(
        F.sum("count"),
        F.sum(col("label") * col("count")),
        F.min("label") < F.max("label"),
    ).first()
    if not row_count:
        return LinearModel(None)
    if not label_varies:
        # With a constant label, Laplace smoothing keeps the predicted probability from being exactly 0 or 1.
        return LinearModel(
            lit(
                (label_sum + 1) / (row_count + 2)
                if family == "binomial"
                else label_sum / row_count
            )
        )

    categorical_cols = [
        name
        for name in feature_cols
        if isinstance(aggregated.schema[name].dataType, StringType)
    ]
    encodings = map_concurrently(
        df.sparkSession,
        lambda name: _fit_target_encoding(aggregated, name, label_sum / row_count),
        categorical_cols,
    )
    encoded = materialize(
        LinearModel(None, [out_of_fold for out_of_fold, _ in encodings]).with_levels(
            aggregated
        ),
        "training",
    )
    terms = {
        name: (
            zeroifnull(f"{name}_lift")
            if name in categorical_cols
            else col(name).cast("double")
        )
        for name in feature_cols
    }
    feature_sets = accumulate([terms[name] for name in tier] for tier in feature_tiers)
    fits = map_concurrently(
        df.sparkSession,
        lambda features: _fit(encoded, features, family, row_count),
        feature_sets,
    )
    score = min(fits, key=lambda fit: fit.criterion).score
    return LinearModel(
        1 / (1 + exp(-score)) if family == "binomial" else score,
        [overall for _, overall in encodings],
    )


def _fit_target_encoding(
    aggregated: DataFrame, column: str, global_mean: float
) -> tuple[Lookup, Lookup]:
    """Return out-of-fold and full-data lookups of each category's smoothed deviation from the global label mean."""
    residual_sum = col("excess")
    row_count = col("rows")
    window = Window.partitionBy(column)
    fold_stats = aggregated.groupBy(column, "fold").agg(
        F.sum((col("label") - global_mean) * col("count")).alias("excess"),
        F.sum("count").alias("rows"),
    )
    out_of_fold = (F.sum(residual_sum).over(window) - residual_sum) / (
        F.sum(row_count).over(window) - row_count + _LEVEL_PRIOR_ROWS
    )
    overall = F.sum(residual_sum) / (F.sum(row_count) + _LEVEL_PRIOR_ROWS)
    return (
        Lookup(
            fold_stats.select(column, "fold", out_of_fold.alias(f"{column}_lift")),
            [column, "fold"],
        ),
        Lookup(
            fold_stats.groupBy(column).agg(overall.alias(f"{column}_lift")), [column]
        ),
    )


def _fit(
    aggregated: DataFrame, terms: list[Column], family: Family, row_count: int
) -> _FitResult:
    named_terms = {f"term_{index}": term for index, term in enumerate(terms)}
    assembled = VectorAssembler(
        inputCols=list(named_terms), outputCol="features"
    ).transform(aggregated.withColumns(named_terms))
    regression = GeneralizedLinearRegression(
        family=family, weightCol="count", regParam=_PRIOR_ROWS / row_count, tol=1e-3
    )
    model = regression.fit(assembled)
    deviance = model.summary.deviance
    likelihood_term = (
        deviance
        if family == "binomial"
        else row_count * math.log(deviance / row_count + 1e-12)
    )
    effects = (
        term * float(coefficient)
        for term, coefficient in zip(terms, model.coefficients, strict=True)
    )
    return _FitResult(
        sum(effects, lit(model.intercept)),
        likelihood_term + len(terms) * math.log(row_count),
    )
