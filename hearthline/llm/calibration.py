"""Probability calibration of raw scores, using a logistic regression fit on all labelled rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from hearthline.models.linear import LinearModel

_L2_PENALTY = 1.0
_TOLERANCE = 1e-8


def aggregate_label_counts(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Count the `rows` and `positives` for each distinct combination of feature values."""
    counts = count("*").alias("rows"), count_if(label_col).alias("positives")
    return examples.groupBy(*feature_cols).agg(*counts)


def fit_calibration(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit an L2-regularized logistic regression on low-cardinality features.

    Spark aggregates the label counts in one pass, then Newton's method runs on the driver. With
    no examples, the model always predicts a probability of 0.5.
    """
    label_counts = np.array(
        sorted(aggregate_label_counts(examples, feature_cols, label_col).collect()),
        float,
    )
    *feature_values, row_counts, positives = label_counts.reshape(
        -1, len(feature_cols) + 2
    ).T
    design_matrix = np.column_stack([*feature_values, np.ones(len(row_counts))])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            row_counts @ np.logaddexp(0, logits)
            - positives @ logits
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (row_counts * probs - positives) + _L2_PENALTY * weights
        )
        hessian = design_matrix.T * (row_counts * probs * (1 - probs)) @ design_matrix
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            *coefficients, intercept = weights.round(6).tolist()
            return LinearModel(dict(zip(feature_cols, coefficients)), intercept)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2
