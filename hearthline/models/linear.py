"""Linear models fitted on Spark and applied as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from hearthline.scratch import materialize
from hearthline.sources.store import Table

# Round weights so that results don't depend on floating-point summation order across tasks.
_ROUND_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature columns."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Convert a logistic model's score to a probability using the sigmoid function."""
        return 1 / (1 + exp(-self.score()))

    def save(self, table: Table) -> None:
        """Write the model to `table`, with one row per term."""
        terms = [("intercept", self.intercept), *self.weights.items()]
        table.replace_with_records(terms, "term string, weight double")

    @classmethod
    def load(cls, table: Table) -> LinearModel:
        """Load a model written by `save`."""
        weights = dict(table.read().collect())
        intercept = weights.pop("intercept")
        return cls(weights, intercept)


def fit_least_squares(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a linear regression without an intercept, building the normal equations in one pass.

    MLlib would scan the data twice and fails on empty input. Here, empty input gives a model that
    predicts zero.
    """
    sum_exprs = (
        f"coalesce(sum({a} * {b}), 0)"
        for a in feature_cols
        for b in [*feature_cols, label_col]
    )
    sums = np.reshape(
        training_df.selectExpr(*sum_exprs).first(), (len(feature_cols), -1)
    )
    return _build_rounded_model(
        feature_cols, np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0], 0.0
    )


def fit_logistic(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit an L2-regularized logistic regression, or a smoothed base rate if a class is missing."""
    training_df = materialize(training_df.select(*feature_cols, label_col))
    positives, total = training_df.agg(count_if(label_col), count("*")).first()
    if positives in (0, total):
        return LinearModel({}, math.log((positives + 1) / (total - positives + 1)))
    vectors = training_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
    return _build_rounded_model(
        feature_cols, model.coefficients.toArray(), model.intercept
    )


def _build_rounded_model(
    feature_cols: Sequence[str], weights: np.ndarray, intercept: float
) -> LinearModel:
    rounded = np.round(weights, _ROUND_DIGITS).tolist()
    return LinearModel(
        dict(zip(feature_cols, rounded)), round(intercept, _ROUND_DIGITS)
    )
