"""NumPy routines for building and scoring isolation trees inside Spark tasks.

See Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Nodes use binary heap indexing: the root is 1,
and node k has left child 2k (values at or below its threshold) and right child 2k + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from ledgerwind.session import register_pickle_by_value

register_pickle_by_value(__name__)


def depth_limit(sample_size: int) -> int:
    """Return the maximum tree depth, ``ceil(log2(sample_size))``."""
    return (sample_size - 1).bit_length()


def average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return num_rows - 1.0
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def grow_tree(
    sample: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> list[dict]:
    """Build an isolation tree by randomly splitting ``sample`` (one column per feature). Return nodes in ID order."""
    first_max_depth_id = 1 << depth_limit(len(sample))
    nodes, queue = [], [(1, sample)]
    for node_id, rows in queue:
        feature = threshold = None
        if node_id < first_max_depth_id and len(rows) > 1:
            mins, maxs = rows.min(axis=0).tolist(), rows.max(axis=0).tolist()
            if splittable_indices := [
                feature_index
                for feature_index, low in enumerate(mins)
                if low < maxs[feature_index]
            ]:
                feature_index, split_fraction = (
                    splittable_indices[int(rng.random() * len(splittable_indices))],
                    rng.random(),
                )
                low, high = mins[feature_index], maxs[feature_index]
                feature = features[feature_index]
                threshold = min(
                    max(low * (1 - split_fraction) + high * split_fraction, low),
                    math.nextafter(high, low),
                )
                left_mask = rows[:, feature_index] <= threshold
                queue += [
                    (2 * node_id, rows[left_mask]),
                    (2 * node_id + 1, rows[~left_mask]),
                ]
        nodes.append(
            {
                "id": node_id,
                "size": len(rows),
                "feature": feature,
                "threshold": threshold,
            }
        )
    return nodes


class TreeArrays:
    """An array representation of an isolation forest for vectorized traversal of row batches.

    A leaf above the maximum depth routes every row left, down to the index that stores its path length.
    With one or two features, a tree's thresholds partition the feature space into a small grid, and
    looking up a row's cell is several times faster than traversing the tree.
    """

    def __init__(
        self, trees: Sequence[Sequence[Mapping]], features: Sequence[str]
    ) -> None:
        sample_size = int(trees[0][0]["size"])
        self.levels = depth_limit(sample_size)
        self.usual_total = average_path_length(sample_size) * len(trees)
        shape = (len(trees), 2 << self.levels)
        self.feature = np.zeros(shape, np.intp)
        self.threshold = np.full(shape, np.inf)
        self.path_length = np.zeros(shape)
        for tree_index, nodes in enumerate(trees):
            for node in nodes:
                node_id = int(node["id"])
                if node["feature"] is None:
                    depth = node_id.bit_length() - 1
                    self.path_length[tree_index, node_id << (self.levels - depth)] = (
                        depth + average_path_length(node["size"])
                    )
                else:
                    self.feature[tree_index, node_id] = features.index(node["feature"])
                    self.threshold[tree_index, node_id] = node["threshold"]
        self.grids = (
            [self._grid(tree_index, len(features)) for tree_index in range(len(trees))]
            if len(features) <= 2
            else None
        )

    def relative_depth(self, points: np.ndarray) -> np.ndarray:
        """Return each row's mean path length divided by the expected length, or 1 if the sample size is 1."""
        if not self.usual_total:
            return np.ones(len(points))
        if self.grids:
            return sum(self._look_up(points)) / self.usual_total
        return (
            sum(
                self._descend(tree_index, points)
                for tree_index in range(len(self.feature))
            )
            / self.usual_total
        )

    def _descend(self, tree_index: int, points: np.ndarray) -> np.ndarray:
        feature = self.feature[tree_index]
        threshold = self.threshold[tree_index]
        row_indices = np.arange(len(points))
        node_ids = np.ones(len(points), np.intp)
        for _ in range(self.levels):
            node_ids += node_ids + (
                points[row_indices, feature[node_ids]] > threshold[node_ids]
            )
        return self.path_length[tree_index, node_ids]

    def _grid(
        self, tree_index: int, features: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Build a tree's lookup grid: the upper cell edges along each feature and the path length of each cell."""
        edges = [
            np.union1d(
                self.threshold[tree_index, self.feature[tree_index] == axis], [np.inf]
            )
            for axis in range(features)
        ]
        corners = np.stack(np.meshgrid(*edges, indexing="ij"), axis=-1).reshape(
            -1, features
        )
        return edges, self._descend(tree_index, corners)

    def _look_up(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's path lengths. The batch is sorted once, so each tree only binary-searches for its few edges."""
        unique_by_feature = [
            np.unique(column, return_inverse=True) for column in points.T
        ]
        for edges, path_lengths in self.grids:
            cell_indices = 0
            for upper_edges, (unique_values, ranks) in zip(edges, unique_by_feature):
                bin_counts = np.diff(
                    unique_values.searchsorted(upper_edges[:-1], "right"),
                    prepend=0,
                    append=len(unique_values),
                )
                cell_indices = (
                    cell_indices * len(upper_edges)
                    + np.arange(len(upper_edges)).repeat(bin_counts)[ranks]
                )
            yield path_lengths[cell_indices]
