"""Sparse gradient descent for parameter tables where each batch updates only a few rows."""

import numpy as np
import pandas as pd


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


class SparseAdagrad:
    """Adagrad optimizer that updates ``table`` in place, with a decaying step size per parameter."""

    def __init__(
        self, table: np.ndarray, rate: float, initial_accumulator: float = 0.1
    ) -> None:
        self._table, self._rate = table, rate
        self._squares = np.full_like(table, initial_accumulator)

    def step(
        self, rows: np.ndarray, gradients: np.ndarray, weight_decay: float = 0.0
    ) -> None:
        """Apply one gradient per entry of ``rows``, summing the gradients of duplicate indices."""
        inverse, unique_rows = pd.factorize(rows)
        row_grads = np.column_stack(
            [np.bincount(inverse, column) for column in gradients.T]
        )
        weights = self._table[unique_rows]
        row_grads = row_grads.astype(np.float32) + weight_decay * weights
        self._squares[unique_rows] = squares = self._squares[unique_rows] + np.square(
            row_grads
        )
        self._table[unique_rows] = weights - self._rate * row_grads / np.sqrt(squares)
