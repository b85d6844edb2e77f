"""Logistic regression, fitted on the cluster and applied as a plain column expression."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
)

# Variance of the normal prior on the weights, assuming features are scaled to about 0..1.
_PRIOR_VARIANCE = 10.0
# Weights are rounded to remove floating-point noise from the summation order across tasks.
_DECIMAL_PLACES = 6


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a boolean ``label_col`` on non-null ``feature_cols`` and return a log-odds expression.

    Iteratively reweighted least squares takes about ten passes, so ``train_df`` should be
    materialized. If either class is missing, returns the log-odds of the smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return lit(math.log((num_positives + 1) / (num_rows - num_positives + 1)))

    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    # Spark divides the loss by the training set's total variance, so scale the penalty to match.
    reg_param = num_rows / (
        _PRIOR_VARIANCE * num_positives * (num_rows - num_positives)
    )
    glr = GeneralizedLinearRegression(family="binomial", regParam=reg_param, tol=1e-3)
    model = glr.fit(
        assembled_df.select("features", col(label_col).cast("double").alias("label"))
    )
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    terms = (col(name) * round(weight, _DECIMAL_PLACES) for name, weight in weights)
    return sum(terms, lit(round(model.intercept, _DECIMAL_PLACES)))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability between 0 and 1."""
    return 1 / (1 + exp(-log_odds))


def min_max_scale(
    value: Column, low: float, high: float, missing: float = 0.0
) -> Column:
    """Scale ``value`` from ``[low, high]`` to ``[0, 1]``, clipping outliers to cap their effect."""
    scaled = coalesce((value.cast("double") - low) / (high - low), lit(missing))
    return greatest(lit(0.0), least(lit(1.0), scaled))
