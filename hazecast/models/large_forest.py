"""Train a random forest on more rows than the executors can cache, one tree level per pass.

Rows are materialized once, in chunks of a few dozen bytes per row. For each level, tasks build
histograms of weights and label sums per cell for the active nodes, and Spark merges them and picks
the best splits. Only the lower-weight child of a split is aggregated; its sibling's histogram is
derived by subtraction from the parent. No state is kept per row and tree, and only the chosen
splits are collected to the driver.

Bootstrap weights are determined by the seed, the row key and the tree. Labels are quantized to
about a millionth of their typical magnitude so that their sums are exact. The forest is therefore
independent of chunk size and partitioning.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, posexplode, try_divide, xxhash64

from hazecast.models.forest_files import as_mllib_forest
from hazecast.models.grids import Grid, iter_chunks
from hazecast.models.trees import SPLIT_STAT_COLUMNS, as_matrix, split_gain
from hazecast.session import (
    NARROW_ROWS_CONF,
    configured,
    materialize,
    materialize_with,
    get_task_rows,
)

# Each task emits histograms for a whole level, and their total size doubles with each level.
MAX_DEPTH = 11

_MAX_ROWS_PER_TASK = 2_000_000
_BLOCK_ROWS = 2**16
_MAX_JOINT_CELLS = 4096
_ROWS_PER_JOINT_CELL = 16
_SPLITS_PER_GROUP = 16
_LABEL_BITS = 20
_CHUNK_SCHEMA = (
    "cells binary, labels binary, draws binary, sizes array<bigint>, least double, "
    "greatest double, exponents bigint, nonzero bigint"
)
_COUNTS_SCHEMA = "tree bigint, node bigint, counts binary"
_SPLITS_SCHEMA = f"{_COUNTS_SCHEMA}, feature bigint, cell bigint, {', '.join(f'{s} double' for s in SPLIT_STAT_COLUMNS)}"
_POISSON_WEIGHTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def grow_forest(
    df: DataFrame,
    n_rows: int,
    key_cols: Sequence[str],
    regressor: RandomForestRegressor,
    grids: Mapping[str, Grid] | None = None,
) -> RandomForestRegressionModel:
    """Fit a forest with the params of ``regressor`` on ``label`` and pre-binned ``features``.

    If ``grids`` is given, the source columns are binned directly and ``features`` is not read.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    feature_cols = [
        F.col(name).cast("double").alias(f"_{i}") for i, name in enumerate(grids or ())
    ]
    pack_fn = partial(
        _pack_chunks, get_task_rows(spark), list(grids.values()) if grids else []
    )
    hashed_df = df.select(
        *(feature_cols or [vector_to_array("features").alias("points")]),
        F.col("label").cast("double"),
        xxhash64(lit(regressor.getSeed()), *key_cols).alias("draw"),
    )
    with configured(spark, NARROW_ROWS_CONF):
        chunks_df, label_stats = materialize_with(
            hashed_df.mapInArrow(pack_fn, _CHUNK_SCHEMA).repartition(n_partitions),
            least=F.min("least"),
            greatest=F.max("greatest"),
            exponent=try_divide(F.sum("exponents"), F.sum("nonzero")),
        )
    grid_sizes = (
        chunks_df.select(posexplode("sizes")).groupBy("pos").max("col").collect()
    )
    borders = np.cumsum([0, *(size for _, size in sorted(grid_sizes))])
    step = 2.0 ** (round(label_stats["exponent"] or 0) - _LABEL_BITS)
    min_leaf_rows = regressor.getMinInstancesPerNode()

    def find_splits(histograms: pa.Table) -> pa.Table:
        return _choose_splits(histograms, borders, min_leaf_rows)

    level_df = spark.createDataFrame([], _SPLITS_SCHEMA).where("false")
    splits = level_df.drop("counts").toArrow()
    for depth in range(regressor.getMaxDepth()):
        histogram_fn = partial(
            _compute_level_histograms,
            borders,
            step,
            regressor.getNumTrees(),
            depth,
            splits,
        )
        children_df = chunks_df.select("cells", "labels", "draws").mapInArrow(
            histogram_fn, _COUNTS_SCHEMA
        )
        histograms_df = children_df.withColumn("parent", expr("node DIV 2")).union(
            level_df.select("tree", "node", "counts", F.col("node").alias("parent"))
        )
        keyed_df = histograms_df.withColumn(
            "group", expr(f"parent DIV {_SPLITS_PER_GROUP}")
        )
        level_df = materialize(
            keyed_df.groupBy("tree", "group").applyInArrow(find_splits, _SPLITS_SCHEMA)
        )
        level_splits = level_df.drop("counts").toArrow()
        if not level_splits.num_rows:
            break
        splits = pa.concat_tables([splits, level_splits])
        splits = splits.sort_by([("tree", "ascending"), ("node", "ascending")])
    return as_mllib_forest(
        spark,
        regressor,
        splits,
        len(grid_sizes),
        (label_stats["least"], label_stats["greatest"]),
    )


def bootstrap_weights(hashes: np.ndarray, tree: int) -> np.ndarray:
    """Return a Poisson(1) weight per row, derived by multiply-shift hashing of the row hash."""
    multiplier = pow(0xD1342543DE82EF95, tree + 1, 2**64)
    return _POISSON_WEIGHTS.take((hashes * np.uint64(multiplier) >> 48).view(np.int64))


def _pack_chunks(
    chunk_rows: int, grids: Sequence[Grid], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, chunk_rows):
        if grids:
            features = np.stack(
                [grid.cells(x.to_numpy()) for grid, x in zip(grids, chunk.columns)]
            )
        else:
            features = as_matrix(
                chunk["points"].combine_chunks(), len(chunk["points"][0])
            ).T
        cells = features.astype(np.uint16, order="C")
        labels = chunk["label"].to_numpy()
        if (cells != features).any():
            raise ValueError(
                "the features of a large training set must be the cells of a grid"
            )
        yield pa.record_batch(
            {
                "cells": [cells.tobytes()],
                "labels": [labels.tobytes()],
                "draws": [chunk["draw"].to_numpy().tobytes()],
                "sizes": [cells.max(axis=1).astype(np.int64) + 1],
                "least": [labels.min()],
                "greatest": [labels.max()],
                "exponents": [np.frexp(labels)[1].sum(dtype=np.int64)],
                "nonzero": [np.count_nonzero(labels)],
            }
        )


class _FeatureBundles:
    """Groups of adjacent features that share a joint histogram of at most ``max_cells`` cells.

    Each row then needs one histogram update per bundle instead of one per feature.
    """

    def __init__(self, sizes: Sequence[int], max_cells: int):
        self.shapes: list[list[int]] = []
        for size in sizes:
            if not self.shapes or math.prod(self.shapes[-1]) * size > max_cells:
                self.shapes.append([])
            self.shapes[-1].append(size)
        self.borders = np.cumsum([0, *map(math.prod, self.shapes)])

    def joint_cells(self, cells: np.ndarray) -> np.ndarray:
        """Return the index into the concatenated joint histograms for each bundle and row."""
        joint = np.zeros(
            (len(self.shapes), cells.shape[1]), np.min_scalar_type(self.borders[-1])
        )
        features = iter(cells)
        for bundle, shape, offset in zip(joint, self.shapes, self.borders.tolist()):
            for size in shape:
                bundle *= size
                bundle += next(features)
            bundle += offset
        return joint

    def by_feature(self, histograms: np.ndarray) -> np.ndarray:
        """Marginalize each node's joint histograms into per-feature histograms."""
        marginals = []
        for shape, joint in zip(self.shapes, np.hsplit(histograms, self.borders[1:-1])):
            for size in shape[:-1]:
                joint = joint.reshape(len(histograms), size, -1)
                marginals.append(joint.sum(axis=2))
                joint = joint.sum(axis=1)
            marginals.append(joint)
        return np.hstack(marginals)


class _RowBlock(NamedTuple):
    """Rows aggregated together. ``amounts`` packs weights (real part) and labels (imaginary)."""

    above: np.ndarray
    cells: np.ndarray
    amounts: np.ndarray
    draws: np.ndarray


class _TreeLevel:
    """One tree's ``nodes`` that need histograms at ``depth``, and the splits leading to them.

    The cells of all features are concatenated, and ``borders`` holds each feature's start offset.
    """

    def __init__(self, tree: int, splits: pa.Table, depth: int, borders: np.ndarray):
        internal_splits = splits.filter(splits["right_weight"].to_numpy() > 0)
        split = {
            name: internal_splits[name].to_numpy()
            for name in internal_splits.column_names
        }
        smaller_children = 2 * split["node"] + (
            split["right_weight"] < split["left_weight"]
        )
        self.tree, self.depth = tree, depth
        self.nodes = (
            smaller_children[smaller_children >> depth == 1]
            if depth
            else np.ones(1, int)
        )
        self.tests, self.places = np.full((2, 2 << depth), -1)
        self.tests[split["node"]] = borders[split["feature"]] + split["cell"]
        self.places[self.nodes] = np.arange(len(self.nodes))

    def reached(
        self, split_masks: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's node ID and the indices of rows in ``nodes``. Skips empty branches."""
        node_ids = np.ones(n_rows, np.uint16)
        nodes = np.ones(1, int)
        row_masks = np.full((1, split_masks.shape[1]), 255, np.uint8)
        for _ in range(self.depth):
            is_active = (self.tests[nodes] >= 0) & (row_masks.max(axis=1) > 0)
            nodes = nodes[is_active]
            row_masks = row_masks[is_active]
            right_masks = row_masks & split_masks[self.tests[nodes]]
            node_ids += node_ids + np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=n_rows
            )
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            row_masks = np.concatenate([row_masks ^ right_masks, right_masks])
        selected_mask = np.bitwise_or.reduce(row_masks[self.places[nodes] >= 0])
        return node_ids, np.flatnonzero(
            np.unpackbits(selected_mask, count=n_rows).view(bool)
        )

    def count(
        self, blocks: Sequence[_RowBlock], bundles: _FeatureBundles
    ) -> np.ndarray:
        """Build histograms of bootstrap weights and weighted label sums per node and cell."""
        histograms = np.zeros((len(self.nodes), bundles.borders[-1]), complex)
        node_offsets = self.places * bundles.borders[-1]
        for block in blocks:
            node_ids, row_indices = self.reached(block.above, len(block.draws))
            weights = bootstrap_weights(block.draws.take(row_indices), self.tree)
            in_bag = np.flatnonzero(weights > 0)
            row_indices = row_indices.take(in_bag)
            offsets = node_offsets.take(node_ids.take(row_indices))
            weighted_stats = block.amounts.take(row_indices) * weights.take(in_bag)
            for bundle in block.cells:
                np.add.at(
                    histograms.ravel(),
                    offsets + bundle.take(row_indices),
                    weighted_stats,
                )
        return bundles.by_feature(histograms)


def _build_split_bitmasks(cells: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Build a bitmask per feature and cell, marking the rows that fall in a higher cell."""
    features = zip(cells, sizes)
    return np.stack(
        [np.packbits(col > cell) for col, size in features for cell in range(size)]
    )


def _unpack_chunks(
    batches: Iterator[pa.RecordBatch], level: _TreeLevel, sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return a task's cells, labels, row hashes and node IDs in ``level``, or ``[]`` if empty."""
    chunks = []
    for batch in batches:
        for cells, labels, hashes in zip(*batch.columns):
            labels = np.frombuffer(labels.as_py())
            hashes = np.frombuffer(hashes.as_py(), np.uint64)
            cells = np.frombuffer(cells.as_py(), np.uint16).reshape(-1, len(hashes))
            cells = cells.astype(np.min_scalar_type(max(sizes)))
            node_ids, _ = level.reached(
                _build_split_bitmasks(cells, sizes), len(hashes)
            )
            chunks.append((np.ascontiguousarray(cells.T), labels, hashes, node_ids))
    return [np.concatenate(parts) for parts in zip(*chunks)]


def _compute_level_histograms(
    borders: np.ndarray,
    step: float,
    trees: int,
    depth: int,
    splits: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial histograms for the roots, or each lower-weight child at ``depth``."""
    tree_ids = splits["tree"].to_numpy()
    sizes = np.diff(borders).tolist()
    levels = [
        _TreeLevel(i, splits.filter(tree_ids == i), depth, borders)
        for i in range(trees)
    ]
    if not (unpacked := _unpack_chunks(batches, levels[0], sizes)):
        return
    cells, labels, hashes, node_ids = unpacked
    bundles = _FeatureBundles(
        sizes, min(_MAX_JOINT_CELLS, len(hashes) // _ROWS_PER_JOINT_CELL >> depth)
    )
    # Sorting by one tree's nodes clusters similar rows, so a block reaches few nodes in any tree.
    sort_order = np.argsort(node_ids, kind="stable")
    blocks = []
    for indices in np.array_split(sort_order, math.ceil(len(sort_order) / _BLOCK_ROWS)):
        block_cells = np.ascontiguousarray(cells.take(indices, axis=0).T)
        stats = 1 + 1j * np.rint(labels[indices] / step) * step
        blocks.append(
            _RowBlock(
                _build_split_bitmasks(block_cells, sizes),
                bundles.joint_cells(block_cells),
                stats,
                hashes[indices],
            )
        )
    for level in levels:
        if len(level.nodes):
            histograms = level.count(blocks, bundles)
            yield pa.record_batch(
                _histogram_columns(level.tree, level.nodes, histograms)
            )


def _choose_splits(
    histograms: pa.Table, borders: np.ndarray, min_leaf_rows: int
) -> pa.Table:
    """Merge partial histograms and select each node's highest-gain split, taking the first on ties.

    A root with no positive-gain split is emitted with all of its rows on the left.
    """
    totals, parents = {}, {}
    id_columns = (histograms[name].to_pylist() for name in ("node", "parent"))
    for node, parent, packed in zip(*id_columns, histograms["counts"]):
        acc = parents if node == parent else totals
        acc[node] = acc.get(node, 0) + np.frombuffer(packed.as_py(), complex)
    totals |= {
        node ^ 1: parents[node // 2] - hist for node, hist in totals.items() if node > 1
    }
    nodes = np.array([*totals], int)
    merged = np.reshape([*totals.values()], (-1, borders[-1]))

    left = np.hstack([hist.cumsum(axis=1) for hist in np.hsplit(merged, borders[1:-1])])
    right = left[:, -1:] - left
    is_valid = (np.minimum(left.real, right.real) >= min_leaf_rows) & (merged.real > 0)
    with np.errstate(invalid="ignore", divide="ignore"):
        gains = np.where(
            is_valid, split_gain(left.real, left.imag, right.real, right.imag), 0
        )
    has_gain = gains.max(axis=1) > 0
    node_indices = np.flatnonzero(has_gain | (nodes == 1))
    best_splits = np.where(has_gain, gains.argmax(axis=1), borders[-1] - 1)[
        node_indices
    ]
    feature = np.searchsorted(borders, best_splits, "right") - 1
    left = left[node_indices, best_splits]
    right = right[node_indices, best_splits]
    return pa.table(
        _histogram_columns(
            histograms["tree"][0].as_py(), nodes[node_indices], merged[node_indices]
        )
        | {"feature": feature, "cell": best_splits - borders[feature]}
        | dict(zip(SPLIT_STAT_COLUMNS, (left.real, left.imag, right.real, right.imag)))
    )


def _histogram_columns(tree: int, nodes: np.ndarray, histograms: np.ndarray) -> dict:
    packed = pa.array([hist.tobytes() for hist in histograms], pa.binary())
    return {"tree": np.full(len(nodes), tree), "node": nodes, "counts": packed}
