"""Logistic regression on a small sparse matrix."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-3
_MAX_STEP_SIZE = 1.0


@dataclass(frozen=True)
class Features:
    """A feature matrix with ``width`` sparse columns in coordinate (COO) format, followed by the ``dense`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    dense: np.ndarray

    def beside(self, column: np.ndarray) -> "Features":
        """Return a new matrix with ``column`` appended to the dense columns."""
        return Features(
            self.rows,
            self.columns,
            self.values,
            self.width,
            np.column_stack([self.dense, column]),
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        sparse_logits = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.dense)
        )
        return _sigmoid(sparse_logits + self.dense @ weights[self.width :])


def fit_logistic(
    features: Features,
    labels: np.ndarray,
    train_mask: np.ndarray,
    selected_columns: np.ndarray,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Fit elastic-net weights on the rows in ``train_mask`` by coordinate descent, one Newton step per column.

    Sparse columns are used only if listed in ``selected_columns``. Dense columns are exempt from the ``l1`` penalty.
    The first dense column is the intercept; the second is a discount, whose weight is constrained to be non-positive.
    """
    entries = np.flatnonzero(train_mask[features.rows])
    entries = entries[np.argsort(features.columns[entries], kind="stable")]
    column_offsets = np.searchsorted(
        features.columns[entries], np.arange(features.width + 1)
    )
    train_rows = np.flatnonzero(train_mask)
    columns = [
        (features.width + j, train_rows, values[train_rows], 0.0)
        for j, values in enumerate(features.dense.T)
    ]
    for j in selected_columns:
        column_entries = entries[column_offsets[j] : column_offsets[j + 1]]
        columns.append(
            (j, features.rows[column_entries], features.values[column_entries], l1)
        )

    weights = np.zeros(features.width + features.dense.shape[1])
    logits = np.zeros(len(labels))
    for iteration in range(_MAX_ITERATIONS):
        # Zero weights rarely become nonzero, so revisit them only on periodic full passes.
        is_full_pass, max_update = iteration % 5 == 0, 0.0
        for j, rows, values, penalty in columns:
            if not (is_full_pass or weights[j]):
                continue
            predicted = _sigmoid(logits[rows])
            gradient = values @ (predicted - labels[rows]) + l2 * weights[j]
            hessian = (values * values) @ (predicted * (1 - predicted)) + l2
            new_weight = weights[j] - gradient / hessian
            new_weight -= max(-penalty / hessian, min(penalty / hessian, new_weight))
            new_weight = min(new_weight, 0.0) if j == features.width + 1 else new_weight
            step = max(-_MAX_STEP_SIZE, min(_MAX_STEP_SIZE, new_weight - weights[j]))
            weights[j] += step
            logits[rows] += step * values
            max_update = max(max_update, abs(step))
        if is_full_pass and max_update < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
