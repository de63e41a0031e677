"""Recursive reference implementation for site trees, and tests for tree decision paths."""

import numpy as np
import pyarrow as pa
import pytest
from hazecast.models.trees import Trees
from hazecast.schemas import TARGET


def compute_reference_predictions(x, y, max_depth, min_leaf_size):
    """Return in-sample predictions from a regression tree fitted by exhaustive split search."""
    best_mask = None
    best_sse = y.var() * len(y) - 1e-9
    for column in x.T if max_depth else []:
        for threshold in np.unique(column)[:-1]:
            left_mask = column <= threshold
            sse = sum(y[mask].var() * mask.sum() for mask in (left_mask, ~left_mask))
            if (
                min(left_mask.sum(), (~left_mask).sum()) >= min_leaf_size
                and sse < best_sse
            ):
                best_mask, best_sse = left_mask, sse
    predictions = np.full(len(y), y.mean())
    for mask in () if best_mask is None else (best_mask, ~best_mask):
        predictions[mask] = compute_reference_predictions(
            x[mask], y[mask], max_depth - 1, min_leaf_size
        )
    return predictions


def test_contributions_are_additive_and_zero_for_unused_features():
    column_names = ["tree", "node", "feature", "cell", "left_mean", "right_mean"]
    splits = [
        (0, 1, 0, 0, 6.0, 14.0),
        (0, 3, 1, 0, 13.0, 15.0),
        (1, 1, 0, 0, 8.0, 12.0),
    ]
    trees, *_ = Trees.from_splits(
        pa.table(list(map(list, zip(*splits))), column_names), 2, 10.0
    )
    x = np.array([[0, 1, 5], [1, 0, 6], [1, 1, 7]])
    assert trees.predict_by_depth(x).tolist() == [
        [10, 7, 7],
        [10, 13, 12.5],
        [10, 13, 13.5],
    ]
    assert trees.contributions(x).tolist() == [[-3, 0, 0], [3, -0.5, 0], [3, 0.5, 0]]
