"""A factorization machine for sparse rows (Rendle, "Factorization Machines", 2010).

The logit is ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``. The pairwise
interaction term equals half of ``|sum(v[i] x[i])|^2 - sum(|v[i] x[i]|^2)``, so it can be computed
in linear time.
"""

import numpy as np

from kerbflow.llm.descent import SparseAdagrad, sigmoid
from kerbflow.llm.ragged import Ragged


class FactorizationMachine:
    """Binary classifier over sparse ``rows`` of feature indices and their ``feature_values``."""

    def __init__(self, num_features: int, rank: int, seed: int = 0) -> None:
        self.bias = np.zeros((1, 1), np.float32)
        # Column 0 holds the linear weights; the remaining columns hold the latent factors.
        self.table = np.zeros((num_features, 1 + rank), np.float32)
        self.table[:, 1:] = np.random.default_rng(seed).normal(
            0, 0.05, (num_features, rank)
        )

    def logits(self, rows: Ragged, feature_values: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return self._forward(rows, feature_values)[0]

    def fit(
        self,
        rows: Ragged,
        feature_values: np.ndarray,
        labels: np.ndarray,
        steps: int = 400,
        batch_size: int = 64,
        learning_rate: float = 0.5,
        weight_decay: float = 1e-4,
    ) -> None:
        """Minimize the logistic loss on class-balanced mini-batches."""
        sample = np.random.default_rng(0).choice
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        feature_values = Ragged(feature_values, rows.offsets)
        table_opt = SparseAdagrad(self.table, learning_rate)
        bias_opt = SparseAdagrad(self.bias, learning_rate)
        for _ in range(steps):
            batch_indices = np.concatenate(
                [sample(indices, batch_size // 2) for indices in class_indices]
            )
            features = rows.take(batch_indices)
            x = feature_values.take(batch_indices).values
            logits, terms, sums = self._forward(features, x)
            errors = (sigmoid(logits) - labels[batch_indices]).astype(np.float32)
            gradients = features.spread(sums) - terms
            gradients[:, 0] = 1
            gradients *= (features.spread(errors) * x)[:, None]
            table_opt.step(features.values, gradients, weight_decay)
            bias_opt.step(np.zeros(len(errors), int), errors[:, None])

    def _forward(
        self, rows: Ragged, feature_values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        terms = self.table.take(rows.values, axis=0) * feature_values[:, None]
        sums = rows.sums(terms)
        self_interactions = rows.sums(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]))
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - self_interactions) / 2
        return self.bias[0] + sums[:, 0] + interactions, terms, sums
