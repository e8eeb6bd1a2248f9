"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees stored in heap order, one tree per array row.

    An internal node routes rows whose ``feature`` exceeds its ``split`` to the right child. For
    each leaf, ``path`` stores the expected path length, normalized by the average path length.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, rows_per_tree: int, seed: int):
        """Fit each tree on its own subsample of ``sample``, which has one column per feature."""
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(sample))
        max_depth = max(subsample_size - 1, 1).bit_length()
        n_leaves = 2**max_depth
        feature = np.zeros((trees, n_leaves), np.int64)
        split = np.full((trees, n_leaves), np.inf)
        path_lengths = np.zeros((trees, n_leaves))

        def grow_node(tree: int, node: int, depth: int, rows: np.ndarray) -> None:
            varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
            if depth == max_depth or not len(varying_features):
                path_lengths[tree, (node << max_depth - depth) - n_leaves] = (
                    depth + _average_path_length(len(rows))
                )
                return
            feature[tree, node] = rng.choice(varying_features)
            values = rows[:, feature[tree, node]]
            split[tree, node] = rng.uniform(values.min(), values.max())
            grow_node(tree, 2 * node, depth + 1, rows[values <= split[tree, node]])
            grow_node(tree, 2 * node + 1, depth + 1, rows[values > split[tree, node]])

        for tree in range(trees):
            grow_node(tree, 1, 0, sample[rng.permutation(len(sample))[:subsample_size]])
        return cls(
            feature, split, path_lengths / max(_average_path_length(subsample_size), 1)
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score from 0 to 1. Scores above about 0.5 indicate outliers."""
        n_leaves = self.path.shape[1]
        total_path_length = np.zeros(len(rows))
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for feature, split, path_lengths in zip(self.feature, self.split, self.path):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_offsets + feature[nodes]] > split[nodes]
                )
            total_path_length += path_lengths[nodes - n_leaves]
        return 2 ** (-total_path_length / len(self.path))


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))
