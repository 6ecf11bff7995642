"""Random projection forest that assigns vectors to leaves and ranks the leaves to probe for a query."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of random directions sampled per node. The split uses the one with the highest variance.
NUM_CANDIDATE_DIRECTIONS = 8


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees of equal depth. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    ``normals[tree, node]`` is a unit vector, and a vector goes right if its projection exceeds ``offsets[tree, node]``.
    Leaves are numbered consecutively across the forest, in tree order.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @property
    def leaves_per_tree(self) -> int:
        return self.offsets.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        leaves = []
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", vectors, normals[nodes]) > offsets[nodes]
                )
            leaves.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.column_stack(leaves)

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using a priority queue shared across trees.

        A branch's cost is the sum of squared distances from the query to the hyperplanes crossed to reach it.
        """
        margins = self.normals @ query - self.offsets
        first_leaf = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * first_leaf


def build_forest(
    sample: np.ndarray, num_trees: int, depth: int, seed: int
) -> ProjectionForest:
    """Build a forest by recursively splitting the sample at the median, along differences of random vector pairs."""
    rng = np.random.default_rng(seed)
    normals = np.zeros((num_trees, 2**depth, sample.shape[1]))
    offsets = np.zeros((num_trees, 2**depth))
    for tree in range(num_trees):
        rows_by_node = {1: np.arange(len(sample))}
        for node in range(1, 2**depth):
            rows = rows_by_node.pop(node)
            normals[tree, node], offsets[tree, node] = _find_split_plane(
                sample[rows], rng
            )
            goes_right = sample[rows] @ normals[tree, node] > offsets[tree, node]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[~goes_right],
                rows[goes_right],
            )
    return ProjectionForest(normals, offsets)


def _find_split_plane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Return a hyperplane through the gap closest to the median, so duplicate points never lie on it."""
    directions = rng.normal(size=(1, points.shape[1]))
    if len(points):
        points_a, points_b = points[
            rng.integers(len(points), size=(2, NUM_CANDIDATE_DIRECTIONS))
        ]
        directions = np.vstack([directions, points_a - points_b])
    norms = np.linalg.norm(directions, axis=1)
    directions = directions[norms > 0] / norms[norms > 0, None]
    if not len(points):
        return directions[0], 0.0
    normal = directions[np.argmax((points @ directions.T).var(axis=0))]
    projections, counts = np.unique(
        (points @ normal).astype(np.float32), return_counts=True
    )
    if len(projections) == 1:
        return normal, 2 * abs(float(projections[0])) + 1
    split_idx = np.argmin(np.abs(np.cumsum(counts[:-1]) - len(points) / 2))
    return normal, float(projections[split_idx : split_idx + 2].mean(dtype=np.float64))
