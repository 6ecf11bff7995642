"""Gradient-boosted trees for a yes-or-no question, small enough to be applied inside the task that has the rows."""

from dataclasses import dataclass

import numpy as np

from flowglass.llm.training import sigmoid

NUM_TREES = 100
TREE_DEPTH = 5
LEARNING_RATE = 0.3
L2_REGULARIZATION = 1.0
NUM_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees with the root at 1. A row goes right where its ``features`` column exceeds ``cuts``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        logits = np.zeros(len(rows))
        numbers = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (rows[numbers, features[nodes]] > cuts[nodes])
            logits += leaves[nodes - len(leaves)]
        return sigmoid(logits)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> BoostedTrees:
    """Newton boosting of the log loss on features from 0 to ``LEVELS - 1``, each tree grown level by level."""
    model = BoostedTrees(
        *np.zeros((2, trees, 2**depth), np.int64), np.zeros((trees, 2**depth))
    )
    logits = np.zeros(len(rows))
    numbers = np.arange(len(rows))
    width = rows.shape[1]
    # Most values are 0 and always go left, so the histograms are built from the others alone.
    filled_rows, filled_columns = np.nonzero(rows)
    filled_cells = filled_columns * NUM_BINS + rows[filled_rows, filled_columns] - 1

    def split_sums(
        values: np.ndarray, places: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = places[filled_rows] * width * NUM_BINS + filled_cells
        histogram = np.bincount(
            cells, values[filled_rows], count * width * NUM_BINS
        ).reshape(count, width, NUM_BINS)
        right = histogram[..., ::-1].cumsum(axis=-1)[..., ::-1].reshape(count, -1)
        return np.bincount(places, values, count)[:, None] - right, right

    for features, cuts, leaves in zip(model.features, model.cuts, model.leaves):
        predicted = sigmoid(logits)
        slopes, curvatures = labels - predicted, predicted * (1 - predicted)
        nodes = np.ones(len(rows), np.int64)
        for count in 2 ** np.arange(depth):
            sides = zip(
                split_sums(slopes, nodes - count, count),
                split_sums(curvatures, nodes - count, count),
            )
            gains = sum(
                slope**2 / (curvature + L2_REGULARIZATION) for slope, curvature in sides
            )
            features[count : 2 * count], cuts[count : 2 * count] = np.divmod(
                gains.argmax(axis=1), NUM_BINS
            )
            nodes = 2 * nodes + (rows[numbers, features[nodes]] > cuts[nodes])
        slope, curvature = (
            np.bincount(nodes - len(leaves), values, len(leaves))
            for values in (slopes, curvatures)
        )
        leaves[:] = LEARNING_RATE * slope / (curvature + L2_REGULARIZATION)
        logits += leaves[nodes - len(leaves)]
    return model
