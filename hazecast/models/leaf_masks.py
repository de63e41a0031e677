"""Vectorized forest inference using leaf bitmasks instead of tree traversal.

A split that sends a row to the right eliminates the leaves of its left subtree, and the row's exit
leaf is the first one that no split eliminates. Features are binned into grid cells, so the candidate
leaves for each cell are precomputed as one 64-bit mask per tree.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from hazecast.models.stages import FeatureGridModel
from hazecast.schemas import require_columns

_LEAVES = 64
_ALL_LEAVES_MASK = 2**_LEAVES - 1
# Small enough for a block's masks to fit in the CPU cache.
_BLOCK_ROWS = 256
_NODE_PATTERN = re.compile(
    r"^ +(?:Tree (?P<tree>\d+) |If |Predict: (?P<value>\S+)"
    r"|Else \(feature (?P<feature>\d+) > (?P<threshold>\S+)\))",
    re.MULTILINE,
)


def add_prediction(
    df: DataFrame, grid_model: FeatureGridModel, forest: RandomForestRegressionModel
) -> DataFrame:
    """Add a ``prediction`` that is bit-identical to applying ``grid_model`` and then ``forest``.

    Falls back to MLlib if a tree could have more leaves than fit in a 64-bit mask.
    """
    if 2 ** forest.getMaxDepth() > _LEAVES:
        return forest.transform(grid_model.transform(df)).drop("features")
    grids = grid_model.by_column()
    require_columns(df, grids)
    leaf_masks = LeafMasks.of(forest, [len(grid.edges) + 1 for grid in grids.values()])

    @arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        values = (column.to_numpy(zero_copy_only=False) for column in columns)
        return pa.array(
            leaf_masks.predict(
                [grid.cells(x) for grid, x in zip(grids.values(), values)]
            )
        )

    return df.withColumn(
        "prediction", predict(*[expr(f"double(`{name}`)") for name in grids])
    )


class LeafMasks(NamedTuple):
    """Candidate leaf ``masks`` by feature, cell and tree, and leaf ``values`` by tree and leaf."""

    masks: list[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(
        cls, forest: RandomForestRegressionModel, sizes: Sequence[int]
    ) -> "LeafMasks":
        """Build the masks by parsing the forest's ``toDebugString``, which avoids a Spark job."""
        values = np.zeros((forest.getNumTrees, _LEAVES))
        masks = [
            np.full((size, len(values)), _ALL_LEAVES_MASK, np.uint64) for size in sizes
        ]
        tree, leaf, n_nodes, subtree_starts = 0, 0, 0, []
        for match in _NODE_PATTERN.finditer(forest.toDebugString):
            if match["tree"]:
                tree, leaf = int(match["tree"]), 0
            elif match["value"]:
                values[tree, leaf] = float(match["value"])
                leaf, n_nodes = leaf + 1, n_nodes + 1
            elif match["feature"]:
                right_masks = masks[int(match["feature"])][
                    int(float(match["threshold"])) + 1 :
                ]
                right_masks[:, tree] &= np.uint64(
                    _ALL_LEAVES_MASK ^ (2**leaf - 2 ** subtree_starts.pop())
                )
                n_nodes += 1
            else:
                subtree_starts.append(leaf)
        if n_nodes != forest.totalNumNodes:
            raise ValueError(
                f"read {n_nodes} of the forest's {forest.totalNumNodes} nodes"
            )
        return cls(masks, values)

    def predict(self, cells: Sequence[np.ndarray]) -> np.ndarray:
        """Return the mean tree prediction from per-feature ``cells``, summing in MLlib's order."""
        n_rows = len(cells[0])
        used_features = [
            pair
            for pair in zip(self.masks, cells)
            if pair[0][-1].min() < _ALL_LEAVES_MASK
        ]
        exit_leaves = np.empty((len(self.values), n_rows), np.uint8)
        for start in range(0, n_rows, _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            candidates = np.full(
                exit_leaves[:, block].T.shape, _ALL_LEAVES_MASK, np.uint64
            )
            for masks, feature_cells in used_features:
                candidates &= masks.take(feature_cells[block], axis=0)
            exit_leaves[:, block] = (
                np.bitwise_count(candidates ^ (candidates - 1)).T - 1
            )
        total = np.zeros(n_rows)
        for values, leaf_indices in zip(self.values, exit_leaves):
            total += values.take(leaf_indices)
        return total / len(self.values)
