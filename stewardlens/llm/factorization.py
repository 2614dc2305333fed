"""A factorization machine for binary classification, based on Rendle, "Factorization Machines" (2010).

Each pairwise feature interaction is the dot product of two latent vectors. A row's interactions are summed in
linear time, as half the difference between the square of the sum and the sum of the squares.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stewardlens.llm.batches import lengths_to_offsets, concat_ranges

RANK = 8
STEPS = 1500
BATCH_ROWS = 32
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row i is the slice `offsets[i]:offsets[i + 1]` of `features` and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass
class FactorizationMachine:
    """A model with a global bias and one row of `weights` per feature: its linear weight, then its latent vector."""

    bias: float
    weights: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.features, axis=0) * rows.values[:, None]
        sums = np.add.reduceat(terms, rows.offsets[:-1])
        sum_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets[:-1]
        )
        return (
            self.bias
            + sums[:, 0]
            + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares),
            terms,
            sums,
        )

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row. Every row must have at least one feature."""
        return self._forward(rows)[0]

    def fit(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        rng: np.random.Generator,
        steps: int = STEPS,
    ) -> None:
        """Minimise the logistic loss with mini-batch AdaGrad, updating only the features present in each batch."""
        grad_sq_sum = np.full_like(self.weights, 1e-4)
        for batch_indices in rng.integers(len(labels), size=(steps, BATCH_ROWS)):
            batch = rows.take(batch_indices)
            logits, terms, sums = self._forward(batch)
            errors = ((sigmoid(logits) - labels[batch_indices]) / BATCH_ROWS).astype(
                np.float32
            )
            row_indices = np.repeat(np.arange(BATCH_ROWS), np.diff(batch.offsets))
            entry_grads = sums[row_indices] - terms
            entry_grads[:, 0] = 1
            entry_grads *= (errors[row_indices] * batch.values)[:, None]
            active_features, inverse = np.unique(batch.features, return_inverse=True)
            gradient = np.column_stack(
                [np.bincount(inverse, column) for column in entry_grads.T]
            )
            gradient += WEIGHT_DECAY * self.weights[active_features]
            grad_sq_sum[active_features] += gradient**2
            self.weights[active_features] -= (
                LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_features])
            )
            self.bias -= LEARNING_RATE * float(errors.sum())


def train(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int = RANK,
    seed: int = 0,
) -> FactorizationMachine:
    """Train a model over `num_features` features. With no training rows, it predicts 0.5 for every input."""
    rng = np.random.default_rng(seed)
    num_positives = int(labels.sum())
    weights = np.zeros((num_features, rank + 1), np.float32)
    active_features = np.flatnonzero(np.bincount(rows.features))
    weights[active_features, 1:] = rng.normal(0, 0.01, (len(active_features), rank))
    model = FactorizationMachine(
        float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), weights
    )
    if len(labels):
        model.fit(rows, labels, rng)
    return model
