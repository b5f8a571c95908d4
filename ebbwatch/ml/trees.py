"""NumPy kernels for random forest training and prediction on a bounded batch of rows.

The root has node ID 1; the children of node ``n`` are ``2 * n`` and ``2 * n + 1``.
"""

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows go to the right child if their bin for feature ``input`` exceeds ``cut``. Leaves have zero ``gain``.
NODE_DTYPE = np.dtype(
    [("node", "<u4"), ("input", "<i4"), ("cut", "u1"), ("gain", "<f4"), ("vote", "<u4")]
)
# Votes are churn probabilities in fixed point at this scale. Integer sums don't depend on summation order.
VOTE_SCALE = 2**31
_ROUNDING_TOLERANCE = 1e-12


def unpack(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    """Deserialise a column of packed arrays into one concatenated array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


class Batch(NamedTuple):
    """A batch of training rows: a ``bins`` matrix with one column per feature, plus ``labels`` and ``weights``."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table | pa.RecordBatch) -> "Batch":
        """Deserialise packed blocks into a single batch."""
        labels = unpack(blocks["labels"], "u1")
        return cls(
            unpack(blocks["bins"], "u1").reshape(len(labels), -1),
            labels,
            unpack(blocks["weights"], "<f4"),
        )

    def take(self, indices: np.ndarray) -> "Batch":
        """Return the rows at the given indices."""
        return Batch(*(values.take(indices, axis=0) for values in self))

    def packed(self) -> dict[str, bytes]:
        """Serialise this batch into the binary column values of one block."""
        return {name: values.tobytes() for name, values in self._asdict().items()}


def find_leaf_indices(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of each row's leaf in ``nodes``, which must hold one tree sorted by node ID."""
    is_split = nodes["gain"] > 0
    features = nodes["input"].astype(np.intp)
    thresholds = nodes["cut"].copy()
    left_child = 2 * np.cumsum(is_split) - 1
    flat_bins = bins.ravel()
    leaves = np.zeros(len(bins), np.intp)
    rows = np.arange(len(bins))
    node_indices = np.zeros(len(bins), np.intp)
    while len(active := np.flatnonzero(is_split.take(node_indices))):
        if len(active) < len(rows):
            rows = rows.take(active)
            node_indices = node_indices.take(active)
        leaves[rows] = node_indices = left_child.take(node_indices) + (
            flat_bins.take(rows * bins.shape[1] + features.take(node_indices))
            > thresholds.take(node_indices)
        )
    return leaves


def find_best_splits(
    node_ids: np.ndarray, features: np.ndarray, histograms: np.ndarray
) -> np.ndarray:
    """Return nodes with the splits that maximise Gini gain, given weights indexed by class, bin, node and feature."""
    left = histograms.copy()
    for i in range(1, left.shape[1]):
        left[:, i] += left[:, i - 1]
    right = left[:, -1:] - left
    total_weight = left[:, -1, :, 0].sum(0)
    weight_product = (left[0] + left[1]) * (right[0] + right[1])
    scores = (left[1] * right[0] - left[0] * right[1]) ** 2 / np.maximum(
        weight_product, np.finfo(float).tiny
    )
    node_indices = np.arange(len(node_ids))
    best_candidates = scores.max(0).argmax(1)
    scores = scores[:, node_indices, best_candidates]
    nodes = np.zeros(len(node_ids), NODE_DTYPE)
    gains = 2 * scores.max(0) / total_weight
    nodes["node"], nodes["input"], nodes["cut"] = (
        node_ids,
        features[node_indices, best_candidates],
        scores.argmax(0),
    )
    nodes["gain"] = np.where(gains > _ROUNDING_TOLERANCE * total_weight, gains, 0)
    nodes["vote"] = np.rint(left[1, -1, :, 0] / total_weight * VOTE_SCALE)
    return nodes


class TreeGrower(NamedTuple):
    """Grows trees over ``width`` features. All sampling is seeded, so task retries are deterministic."""

    width: int
    bin_count: int
    depth: int
    seed: int

    def bootstrap(self, batch: Batch, tree_id: int, block_id: int) -> Batch:
        """Draw a tree's Poisson bootstrap sample from a block, multiplying each row's weight by its sample count."""
        sample_counts = np.random.default_rng(
            [self.seed, 0, tree_id, block_id]
        ).poisson(1, len(batch.labels))
        weights = (batch.weights * sample_counts).astype("<f4")
        return batch._replace(weights=weights).take(np.flatnonzero(weights))

    def tried_inputs(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(width))`` candidate features for each node."""
        random_keys = np.random.default_rng(
            [self.seed, 1, tree_id, int(node_ids[0])]
        ).random((len(node_ids), self.width))
        return random_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(self.width))].copy()

    def histograms(
        self, batch: Batch, node_indices: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Sum weights by class, bin, node and candidate feature. ``node_indices`` maps each row to its node."""
        row_offsets = np.arange(len(node_indices)) * self.width
        num_candidates = features.shape[1]
        flat_indices = batch.bins.ravel().take(
            features.T.take(node_indices, axis=1) + row_offsets
        ) * np.intp(features.size)
        flat_indices += (
            batch.labels * np.intp(self.bin_count * features.size)
            + node_indices * num_candidates
        )
        flat_indices += np.arange(num_candidates)[:, None]
        sums = np.bincount(
            flat_indices.ravel(),
            np.tile(batch.weights.astype(float), num_candidates),
            2 * self.bin_count * features.size,
        )
        return sums.reshape(2, self.bin_count, *features.shape)

    def split(
        self, node_ids: np.ndarray, features: np.ndarray, histograms: np.ndarray
    ) -> np.ndarray:
        """Apply ``find_best_splits``, keeping nodes at the maximum depth as leaves."""
        nodes = find_best_splits(node_ids, features, histograms)
        nodes["gain"][node_ids >= 2**self.depth] = 0
        return nodes

    def branch(self, batch: Batch, tree_id: int, root_id: int) -> np.ndarray:
        """Grow the subtree rooted at ``root_id``. ``batch`` must contain all rows that reach that node."""
        node_ids = np.array([root_id])
        node_indices = np.zeros(len(batch.labels), np.intp)
        levels = []
        while len(node_ids):
            churn_counts = np.bincount(node_indices, batch.labels)
            is_impure = (churn_counts > 0) & (churn_counts < np.bincount(node_indices))
            nodes = np.zeros(len(node_ids), NODE_DTYPE)
            nodes["node"], nodes["vote"] = node_ids, (churn_counts > 0) * VOTE_SCALE
            if is_impure.any():
                rows = np.flatnonzero(is_impure[node_indices])
                features = self.tried_inputs(tree_id, node_ids[is_impure])
                batch = batch.take(rows)
                node_indices = node_indices[rows]
                histograms = self.histograms(
                    batch, (np.cumsum(is_impure) - 1)[node_indices], features
                )
                nodes[is_impure] = self.split(node_ids[is_impure], features, histograms)
            levels.append(nodes)
            is_split = nodes["gain"] > 0
            if len(rows := np.flatnonzero(is_split[node_indices])) < len(node_indices):
                batch = batch.take(rows)
                node_indices = node_indices[rows]
            goes_right = (
                batch.bins[np.arange(len(node_indices)), nodes["input"][node_indices]]
                > nodes["cut"][node_indices]
            )
            node_indices = 2 * (np.cumsum(is_split) - 1)[node_indices] + goes_right
            node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
        return np.concatenate(levels)
