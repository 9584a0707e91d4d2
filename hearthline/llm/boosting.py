"""Gradient-boosted trees for binary classification on small integer features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from hearthline.llm.calibration import sigmoid, aggregate_label_counts

# Feature values range from 0 to 63; larger values are clipped to 63.
_NUM_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per row. Node `n` has children `2n` and `2n + 1`."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margin(self, features: Column) -> Column:
        """Return the predicted log odds for a feature array column."""

        @arrow_udf("double")
        def predict_margin(feature_arrays: pa.Array) -> pa.Array:
            binned = _bin_features(feature_arrays)
            num_leaves = self.leaves.shape[1]
            row_indices = np.arange(len(binned))
            margins = np.zeros(len(binned))
            for split_features, thresholds, leaves in zip(
                self.features, self.limits, self.leaves
            ):
                nodes = np.ones(len(binned), np.int64)
                for _ in range(num_leaves.bit_length() - 1):
                    nodes = 2 * nodes + (
                        binned[row_indices, split_features[nodes]] > thresholds[nodes]
                    )
                margins += leaves[nodes - num_leaves]
            return pa.array(margins)

        return predict_margin(features)


def fit_boosted_trees(
    examples: DataFrame,
    max_rows: int,
    num_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit on `features` and `label`, sampling at most `max_rows` distinct feature arrays."""
    label_counts = (
        aggregate_label_counts(examples, ["features"], "label")
        .orderBy(xxhash64("features"))
        .limit(max_rows)
    )
    label_counts = label_counts.toArrow()
    model = BoostedTrees(
        *np.zeros((2, num_trees, 1 << depth), np.int64),
        np.zeros((num_trees, 1 << depth))
    )
    if not len(label_counts):
        return model
    binned = _bin_features(label_counts["features"].combine_chunks())
    row_counts = label_counts["rows"].to_numpy()
    positives = label_counts["positives"].to_numpy()

    margins = np.zeros(len(binned))
    for split_features, thresholds, leaves in zip(
        model.features, model.limits, model.leaves
    ):
        probs = sigmoid(margins)
        residuals, hessians = positives - row_counts * probs, row_counts * probs * (
            1 - probs
        )
        nodes = np.ones(len(binned), np.int64)
        for num_nodes in 1 << np.arange(depth):
            level = slice(num_nodes, 2 * num_nodes)
            splits = _find_best_splits(
                binned, nodes - num_nodes, num_nodes, residuals, hessians
            )
            split_features[level], thresholds[level] = splits
            nodes = 2 * nodes + (
                binned[np.arange(len(binned)), split_features[nodes]]
                > thresholds[nodes]
            )
        nodes -= len(leaves)
        residual_sums, hessian_sums = (
            np.bincount(nodes, stat, len(leaves)) for stat in (residuals, hessians)
        )
        leaves[:] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        margins += leaves[nodes]
    return model


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and threshold with the highest gain for each node in a level."""
    num_features = binned.shape[1]
    bin_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + binned
    ).ravel()
    residual_sums, hessian_sums = (
        np.bincount(
            bin_indices,
            np.repeat(stat, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hessian_sums + _L2_PENALTY)
    right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )


def _bin_features(feature_arrays: pa.Array) -> np.ndarray:
    return np.minimum(
        feature_arrays.flatten().to_numpy().reshape(len(feature_arrays), -1),
        _NUM_BINS - 1,
    )
