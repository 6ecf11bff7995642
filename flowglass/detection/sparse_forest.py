"""Random forest for high-cardinality targets, using sparse histograms of only the classes present at each node.

MLlib allocates a counter for every class, node, feature and bin in every task, so its cost grows with the product of
classes, nodes and tasks. Here, each level of all trees takes one pass over the data. Tasks build partial histograms,
Spark shuffles them by node, and only the chosen splits are collected to the driver.
"""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowglass.detection.features import is_sampled
from flowglass.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin edges are computed from a sample of about this many rows, as in MLlib. The histograms still use all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000

_BLOCKS_PER_BATCH = 16
_PARTS_PER_MERGE = 64
_MIN_INFO_GAIN = 1e-12
_FEATURE_VALUE_LIMIT = 1e30
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(15)])
_BLOCK_SCHEMA = "bins binary, weights binary, targets binary"
_COUNTS_SCHEMA = "node long, cells binary, counts binary"
_SPLIT_SCHEMA = "node long, slot long, last_left_bin long, classes array<long>, left array<long>, right array<long>"


class _ForestNodes(NamedTuple):
    """Node arrays for all trees, roots first. A right child's index is ``left + 1``; a leaf is its own left child."""

    feature: np.ndarray
    last_left_bin: np.ndarray
    left: np.ndarray

    def reached(
        self, tree: int, bins: np.ndarray, row_indices: np.ndarray, depth: int
    ) -> np.ndarray:
        """Traverse ``depth`` levels of a tree and return the node reached by each selected row of ``bins``."""
        nodes = np.full(len(row_indices), tree)
        row_offsets = row_indices * bins.shape[1]
        for _ in range(depth):
            nodes = self.left[nodes] + (
                bins.take(row_offsets + self.feature[nodes]) > self.last_left_bin[nodes]
            )
        return nodes


class _TreeLevel(NamedTuple):
    """State for splitting one level of the forest. ``is_open`` marks the nodes to split.

    A histogram cell encodes a class, a slot (an index into the node's candidate features in ``tried``) and a bin.
    """

    nodes: _ForestNodes
    depth: int
    is_open: np.ndarray
    tried: np.ndarray
    classes: int
    bins: int
    min_leaf: int


@dataclass(frozen=True)
class SparseForest:
    """Random forest over binned features. ``leaves`` maps each leaf to its classes and their example counts."""

    edges: list[np.ndarray]
    nodes: _ForestNodes
    leaves: dict[int, tuple[np.ndarray, np.ndarray]]
    trees: int
    depth: int

    @classmethod
    def fit(
        cls,
        estimator: RandomForestClassifier,
        train_df: DataFrame,
        row_count: int,
        num_classes: int,
    ) -> "SparseForest":
        """Fit with entropy impurity, using the tree count, depth, bin count, leaf size and seed of ``estimator``.

        ``train_df`` has ``row_count`` rows, each with a ``flow_id``, a ``values`` array and a ``target`` below
        ``num_classes``. Each tree's bootstrap sample is derived from a hash of the id, so the forest does not depend
        on partitioning. Null sorts below all real values and NaN above.
        """
        num_trees = estimator.getNumTrees()
        num_bins = estimator.getMaxBins()
        min_leaf = estimator.getMinInstancesPerNode()
        sample = (
            train_df.filter(is_sampled(row_count, BIN_EDGE_SAMPLE_ROWS))
            .select("values")
            .toArrow()
        )
        edges = [
            _compute_bin_edges(values, num_bins)
            for values in _to_feature_matrix(sample["values"].combine_chunks()).T
        ]
        bootstrap_hashes = F.array(
            *(
                F.xxhash64(F.lit(estimator.getSeed()), F.lit(tree), "flow_id")
                for tree in range(num_trees)
            )
        )
        blocks = checkpoint(
            train_df.select("values", bootstrap_hashes, "target").mapInArrow(
                partial(_pack_blocks, edges), _BLOCK_SCHEMA
            )
        )

        rng = np.random.default_rng(estimator.getSeed() % 2**64)
        features_per_node = (
            math.ceil(math.sqrt(len(edges))) if num_trees > 1 else len(edges)
        )
        nodes = [(0, num_bins, root) for root in range(num_trees)]
        open_nodes = list(range(num_trees))
        leaves = {}
        depth = 0
        while open_nodes and depth < estimator.getMaxDepth():
            is_open = np.zeros(len(nodes), bool)
            candidate_features = np.zeros((features_per_node, len(nodes)), np.int16)
            is_open[open_nodes] = True
            candidate_features[:, open_nodes] = (
                rng.random((len(open_nodes), len(edges)))
                .argsort(axis=1)[:, :features_per_node]
                .T
            )
            level = _TreeLevel(
                _ForestNodes(*map(np.array, zip(*nodes))),
                depth,
                is_open,
                candidate_features,
                num_classes,
                num_bins,
                min_leaf,
            )
            open_nodes, depth = [], depth + 1
            for node, slot, last_left_bin, node_classes, *child_counts in _rows(
                _find_level_splits(blocks, level).to_batches()
            ):
                node_classes, children = np.array(node_classes), [node]
                if slot >= 0:
                    children = [len(nodes), len(nodes) + 1]
                    nodes[node] = (
                        candidate_features[slot, node],
                        last_left_bin,
                        children[0],
                    )
                    nodes += [(0, num_bins, child) for child in children]
                    open_nodes += [
                        child
                        for child, counts in zip(children, child_counts)
                        if np.count_nonzero(counts) > 1
                    ]
                    leaves.pop(node, None)
                for child, counts in zip(children, map(np.array, child_counts)):
                    leaves[child] = node_classes[counts > 0], counts[counts > 0]
        return cls(
            edges, _ForestNodes(*map(np.array, zip(*nodes))), leaves, num_trees, depth
        )

    def predict(self, values: Column) -> Column:
        """Predict the class with the highest leaf probability summed over all trees. Ties go to the lowest index."""
        placeholder_leaf = np.zeros(1, int), np.ones(1)
        classes, counts = zip(
            *(
                self.leaves.get(node, placeholder_leaf)
                for node in range(len(self.nodes.left))
            )
        )
        offsets = np.cumsum([0, *map(len, classes)])
        top_entry_by_node = offsets[:-1] + [*map(np.argmax, counts)]
        classes, probabilities = np.concatenate(classes), np.concatenate(
            [leaf_counts / leaf_counts.sum() for leaf_counts in counts]
        )
        edges = self.edges
        nodes = self.nodes
        num_trees = self.trees
        depth = self.depth

        @F.arrow_udf("long")
        def soft_vote(values: pa.Array) -> pa.Array:
            bins = _assign_bins(edges, values)
            row_indices = np.arange(len(values))
            leaf_ids = np.column_stack(
                [
                    nodes.reached(tree, bins, row_indices, depth)
                    for tree in range(num_trees)
                ]
            )
            top_entries = top_entry_by_node[leaf_ids]
            predictions = classes[
                top_entries[row_indices, probabilities[top_entries].argmax(axis=1)]
            ]
            # A class with over half the total probability cannot be beaten, so only the other rows need the full sum.
            vote_lower_bound = (
                probabilities[top_entries]
                * (classes[top_entries] == predictions[:, None])
            ).sum(axis=1)
            for row in np.flatnonzero(vote_lower_bound <= num_trees / 2):
                entries = np.concatenate(
                    [
                        *map(
                            np.arange,
                            offsets[leaf_ids[row]],
                            offsets[leaf_ids[row] + 1],
                        )
                    ]
                )
                predictions[row] = np.bincount(
                    classes[entries], probabilities[entries]
                ).argmax()
            return pa.array(predictions)

        return soft_vote(values)


def _to_feature_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten()
        .fill_null(-math.inf)
        .to_numpy()
        .reshape(len(list_array), -1)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    return pa.record_batch(
        [*map(pa.array, zip(*rows))],
        [column.split()[0] for column in schema.split(", ")],
    )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges at midpoints between values. No value takes up more than one bin."""
    distinct, counts = np.unique(
        np.fmin(np.maximum(values, -_FEATURE_VALUE_LIMIT), _FEATURE_VALUE_LIMIT),
        return_counts=True,
    )
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= num_bins:
        return midpoints
    cumulative_counts = np.minimum(counts, len(values) / num_bins).cumsum()
    return midpoints[
        np.unique(
            np.abs(
                cumulative_counts[:-1, None] / cumulative_counts[-1]
                - np.arange(1, num_bins) / num_bins
            ).argmin(axis=0)
        )
    ]


def _assign_bins(edges: list[np.ndarray], values: pa.Array) -> np.ndarray:
    """Return each value's bin index as a uint8."""
    return np.column_stack(
        [
            bin_indices.astype(np.uint8)
            for bin_indices in map(np.searchsorted, edges, _to_feature_matrix(values).T)
        ]
    )


def _pack_blocks(
    edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of examples into one binary row of bin indices, per-tree bootstrap weights and targets."""
    for values, bootstrap_hashes, targets in (batch.columns for batch in batches):
        weights = _POISSON_CDF.searchsorted(
            bootstrap_hashes.flatten().to_numpy() / 2.0**64 + 0.5
        ).astype(np.uint8)
        arrays = (
            _assign_bins(edges, values),
            weights,
            targets.to_numpy().astype(np.int32),
        )
        yield _to_record_batch(
            [tuple(array.tobytes() for array in arrays)], _BLOCK_SCHEMA
        )


def _find_level_splits(blocks: DataFrame, level: _TreeLevel) -> pa.Table:
    """Return the best split for each open node, sorted by node.

    If no split improves a node, its ``slot`` is -1 and all of its class counts are in ``left``.
    """
    histograms = (
        blocks.mapInArrow(partial(_count, level), _COUNTS_SCHEMA)
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return (
        histograms.mapInArrow(partial(_choose_splits, level), _SPLIT_SCHEMA)
        .toArrow()
        .sort_by("node")
    )


def _count(
    level: _TreeLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in itertools.batched(_rows(batches), _BLOCKS_PER_BATCH):
        bins, weights, targets = map(b"".join, zip(*blocks))
        targets = np.frombuffer(targets, np.int32)
        bins, weights = (
            np.frombuffer(buffer, np.uint8).reshape(len(targets), -1)
            for buffer in (bins, weights)
        )
        for tree, tree_weights in enumerate(weights.T):
            if histograms := _build_tree_histograms(
                level, tree, bins, tree_weights, targets
            ):
                yield _to_record_batch(histograms, _COUNTS_SCHEMA)


def _build_tree_histograms(
    level: _TreeLevel,
    tree: int,
    bins: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
) -> list[tuple]:
    """Build a sparse histogram (non-empty cells and their counts) for each open node that these examples reach."""
    row_indices = np.flatnonzero(weights)
    nodes = level.nodes.reached(tree, bins, row_indices, level.depth)
    row_indices, nodes = row_indices[level.is_open[nodes]], nodes[level.is_open[nodes]]
    node_class_pairs, pair_indices = np.unique(
        nodes * level.classes + targets[row_indices], return_inverse=True
    )
    row_offsets = row_indices * bins.shape[1]
    weights = weights[row_indices].astype(float)
    slot_histograms = []
    for slot, features in enumerate(level.tried):
        counts = np.bincount(
            pair_indices * level.bins + bins.take(row_offsets + features[nodes]),
            weights,
        )
        nonzero = np.flatnonzero(counts)
        keys = (
            node_class_pairs[nonzero // level.bins] * len(level.tried) + slot
        ) * level.bins + nonzero % level.bins
        slot_histograms.append((keys, counts[nonzero].astype(np.int32)))
    keys, counts = map(np.concatenate, zip(*slot_histograms))
    order = keys.argsort(kind="stable")
    (nodes, cells), counts = (
        np.divmod(keys[order], level.classes * len(level.tried) * level.bins),
        counts[order],
    )
    spans = itertools.pairwise(
        [*np.flatnonzero(np.diff(nodes, prepend=-1)), len(nodes)]
    )
    return [
        (nodes[start], cells[start:end].tobytes(), counts[start:end].tobytes())
        for start, end in spans
    ]


def _choose_splits(
    level: _TreeLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each node's partial histograms in chunks and choose its best split."""
    splits = []
    for node, partial_histograms in itertools.groupby(
        _rows(batches), key=lambda row: row[0]
    ):
        cells, counts = np.empty(0, np.int64), np.empty(0)
        for chunk in itertools.batched(partial_histograms, _PARTS_PER_MERGE):
            _, chunk_cells, chunk_counts = zip(*chunk)
            cells = np.append(cells, np.frombuffer(b"".join(chunk_cells), np.int64))
            cells, inverse_indices = np.unique(cells, return_inverse=True)
            counts = np.bincount(
                inverse_indices,
                np.append(counts, np.frombuffer(b"".join(chunk_counts), np.int32)),
            )
        cells_per_class = len(level.tried) * level.bins
        classes, inverse_indices = np.unique(
            cells // cells_per_class, return_inverse=True
        )
        histogram = np.zeros((len(classes), cells_per_class), np.int64)
        histogram[inverse_indices, cells % cells_per_class] = counts
        slot, last_left_bin, left, right = _find_best_split(
            histogram.reshape(len(classes), -1, level.bins), level.min_leaf
        )
        splits.append((node, slot, last_left_bin, classes, left.copy(), right.copy()))
    if splits:
        yield _to_record_batch(splits, _SPLIT_SCHEMA)


def _find_best_split(
    counts: np.ndarray, min_leaf: int
) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Return the slot and bin with the highest information gain, and the left and right class counts.

    ``counts`` is indexed by class, slot and bin.
    """
    left = counts.cumsum(axis=2)
    right = left[:, :, -1:] - left
    parent = left[:, 0, -1]
    gain = (
        _weighted_entropy(parent) - _weighted_entropy(left) - _weighted_entropy(right)
    ) / parent.sum()
    gain[np.minimum(left.sum(axis=0), right.sum(axis=0)) < min_leaf] = 0
    slot, last_left_bin = (
        divmod(int(gain.argmax()), gain.shape[1])
        if gain.max() > _MIN_INFO_GAIN
        else (-1, -1)
    )
    return (
        slot,
        last_left_bin,
        left[:, slot, last_left_bin],
        right[:, slot, last_left_bin],
    )


def _weighted_entropy(counts: np.ndarray) -> np.ndarray:
    """Return the entropy of the class counts along the first axis, multiplied by their total."""
    total = counts.sum(axis=0)
    return total * np.log(np.maximum(total, 1)) - (
        counts * np.log(np.maximum(counts, 1))
    ).sum(axis=0)
