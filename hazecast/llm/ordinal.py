"""Cumulative-link (proportional odds) regression on sparse binary features.

``P(grade >= k) = sigmoid(score - threshold[k])``, where the score is the sum of the weights of the
features present. Weights are shared across grades, and thresholds increase with the grade.
"""

import numpy as np

_PASSES = 3
_STEPS = 120
_LEARNING_RATE = 0.6
_ENTRIES_PER_BATCH = 2**19


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one row per score with ``P(grade >= k)`` for each grade, plus a trailing 0."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh((scores[:, None] - cutpoints) / 2)) / 2


def fit_ordinal(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    l1_penalty: float,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model and return the selected features, their nonzero weights and the thresholds.

    Example ``rows[i]`` has feature ``features[i]``, and ``labels`` holds each example's 0-based
    grade index. The fit maximizes the L1-penalized log-likelihood over a growing active set of at
    most ``max_features`` features: each pass adds those that best explain the residuals. Among
    features that occur in exactly the same examples, only the lowest id gets a weight.
    """
    is_present = np.zeros(features.max(initial=0) + 1, bool)
    is_present[features] = True
    feature_ids = np.flatnonzero(is_present)
    columns = (np.cumsum(is_present, dtype=np.int32) - 1)[features]
    column_norms = np.sqrt(
        _sparse_matvec(np.ones(len(labels)), rows, columns, len(feature_ids))
    )
    is_duplicate = _duplicate_column_mask(rows, columns, len(labels), len(feature_ids))
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    weights = np.zeros(len(feature_ids))
    thresholds = np.log(label_cdf / (1 - label_cdf))
    scores = np.zeros(len(labels))
    for _ in range(_PASSES):
        score_grad, _ = _gradients(scores, thresholds, labels)
        gains = (
            np.abs(_sparse_matvec(score_grad, rows, columns, len(feature_ids)))
            - l1_penalty
        ) / column_norms
        gains[is_duplicate] = 0
        gains[weights != 0] = np.inf
        top_columns = np.argsort(-gains, kind="stable")[:max_features]
        active = np.zeros(len(feature_ids), bool)
        active[top_columns] = gains[top_columns] > 0
        entry_mask = active[columns]
        active_entries = (
            rows[entry_mask],
            (np.cumsum(active, dtype=np.int32) - 1)[columns[entry_mask]],
        )
        warm_start = weights[active], thresholds
        weights[active], thresholds = _proximal_gradient_descent(
            *active_entries, labels, *warm_start, l1_penalty
        )
        scores = _sparse_matvec(weights[active], *active_entries[::-1], len(labels))
    return feature_ids[weights != 0], weights[weights != 0], thresholds


def _duplicate_column_mask(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
) -> np.ndarray:
    """Flag binary matrix columns that duplicate an earlier one, detected by random projection."""
    projections = _sparse_matvec(
        np.random.default_rng(0).random(num_rows), rows, columns, num_columns
    )
    is_duplicate = np.ones(num_columns, bool)
    is_duplicate[np.unique(projections, return_index=True)[1]] = False
    return is_duplicate


def _sparse_matvec(
    vector: np.ndarray, rows: np.ndarray, columns: np.ndarray, size: int
) -> np.ndarray:
    """Multiply ``vector`` by a binary matrix in COO format, in batches to limit memory use."""
    sums = np.zeros(size)
    for start in range(0, len(rows), _ENTRIES_PER_BATCH):
        batch = slice(start, start + _ENTRIES_PER_BATCH)
        sums += np.bincount(columns[batch], vector.take(rows[batch]), size)
    return sums


def _gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    tail_probs = tail_probabilities(scores, thresholds)
    p_at_least, p_above = (
        tail_probs[np.arange(len(labels)), labels + offset] for offset in (0, 1)
    )
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    num_cutpoints = len(thresholds) + 2
    cutpoint_grad = np.bincount(
        labels, p_at_least * (1 - p_at_least) / likelihood, num_cutpoints
    )
    cutpoint_grad -= np.bincount(
        labels + 1, p_above * (1 - p_above) / likelihood, num_cutpoints
    )
    return p_at_least + p_above - 1, cutpoint_grad[1:-1]


def _proximal_gradient_descent(
    rows: np.ndarray,
    columns: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run proximal gradient descent with momentum and per-parameter step sizes."""
    momentum, second_moment = np.zeros((2, len(weights) + len(thresholds)))
    for step in range(1, _STEPS + 1):
        scores = _sparse_matvec(weights, columns, rows, len(labels))
        score_grad, threshold_grad = _gradients(scores, thresholds, labels)
        gradient = np.append(
            _sparse_matvec(score_grad, rows, columns, len(weights)), threshold_grad
        )
        momentum = 0.8 * momentum + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = _LEARNING_RATE * min(
            step / 10, 1, 2 * (1 - step / (_STEPS + 1))
        )
        step_sizes = learning_rate / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        updated_params = np.append(weights, thresholds) - step_sizes * momentum
        weights, thresholds = np.split(updated_params, [len(weights)])
        magnitudes = np.abs(weights) - l1_penalty * step_sizes[: len(weights)]
        weights = np.sign(weights) * np.maximum(magnitudes, 0)
        spacing = 1e-3 * np.arange(len(thresholds))
        thresholds = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds
