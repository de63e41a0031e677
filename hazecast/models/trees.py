"""Fitted regression trees as NumPy arrays, so that a task can follow the paths of its rows."""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPLIT_STAT_COLUMNS = ("left_weight", "left_sum", "right_weight", "right_sum")

_PATHS_PER_BATCH = 2**13


def split_gain(left_weight, left_sum, right_weight, right_sum):
    """The squared error that a split removes, times its node's weight; for columns or arrays."""
    difference = left_sum / left_weight - right_sum / right_weight
    return difference * difference * left_weight * right_weight


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Arrow lists of ``width`` numbers each as the rows of a matrix, with NaN for null."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel())


class Trees(NamedTuple):
    """The nodes of all trees, one tree after another. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Trees":
        """Read a row per ``tree`` with a list per field. Children are numbered within a tree."""
        table = table.sort_by("tree")
        sizes = table["value"].combine_chunks().value_lengths().to_numpy()
        roots = np.cumsum(sizes) - sizes
        feature, threshold, left, right, value = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in cls._fields[1:]
        )
        first = np.repeat(roots, sizes)
        return cls(roots, feature, threshold, left + first, right + first, value)

    @classmethod
    def from_splits(
        cls, splits: pa.Table, trees: int, root_value: float = 0.0
    ) -> tuple["Trees", np.ndarray, np.ndarray]:
        """The trees that a table of splits describes, and each node's tree and number in it.

        A split has a ``tree``, ``node``, ``feature``, ``cell``, ``left_mean`` and ``right_mean``. A
        root is number 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
        """
        split = {name: splits[name].to_numpy() for name in splits.column_names}
        roots = np.arange(trees) << 32 | 1
        parents, lefts = (
            split["tree"] << 32 | split["node"] * factor for factor in (1, 2)
        )
        keys = np.sort(np.concatenate([roots, lefts, lefts + 1]))
        roots, parents, lefts = (
            np.searchsorted(keys, some) for some in (roots, parents, lefts)
        )
        feature, threshold = np.zeros((2, len(keys)), int)
        left, right = np.tile(np.arange(len(keys)), (2, 1))
        value = np.full(len(keys), float(root_value))
        feature[parents], threshold[parents] = split["feature"], split["cell"]
        left[parents], right[parents] = lefts, lefts + 1
        value[lefts], value[lefts + 1] = split["left_mean"], split["right_mean"]
        return cls(roots, feature, threshold, left, right, value), *np.divmod(
            keys, 2**32
        )

    def descend(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """The node of each row in each tree, level by level, until all are leaves."""
        points = x.T.ravel()
        rows = np.arange(len(x))
        starts = self.feature * np.intp(len(x))
        children = np.column_stack([self.right, self.left]).ravel()
        # A step takes few enough trees for their nodes and rows to stay in the processor's cache.
        at_once = 1 + _PATHS_PER_BATCH // (1 + len(x))
        node = np.repeat(self.roots[:, None], len(x), axis=1)
        moved = True
        while moved:
            yield node.T
            parents = node
            node = np.empty_like(node)
            moved = False
            for first in range(0, len(parents), at_once):
                some = parents[first : first + at_once]
                goes_left = points.take(
                    starts.take(some) + rows
                ) <= self.threshold.take(some)
                node[first : first + at_once] = reached = children.take(
                    2 * some + goes_left
                )
                moved = moved or (reached != some).any()

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean of the trees' outputs for each row."""
        return self._mean_value(*deque(self.descend(x), maxlen=1))

    def predict_by_depth(self, x: np.ndarray) -> np.ndarray:
        """Column d holds the predictions of the trees cut off at depth d; the last is uncut."""
        return np.column_stack([self._mean_value(node) for node in self.descend(x)])

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Per row and feature, how far the splits on that feature moved the prediction."""
        moved = np.zeros(x.size)
        cells = np.arange(len(x))[:, None] * x.shape[1]
        levels = self.descend(x)
        parent = next(levels)
        for node in levels:
            change = self.value[node] - self.value[parent]
            moved += np.bincount(
                (cells + self.feature[parent]).ravel(), change.ravel(), x.size
            )
            parent = node
        return moved.reshape(x.shape) / len(self.roots)

    def _mean_value(self, node: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self.value.take(node.T).T).mean(axis=1)
