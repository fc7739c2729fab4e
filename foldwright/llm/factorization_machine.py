"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse inputs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foldwright.llm.arrays import Ragged, lengths_to_offsets
from foldwright.llm.optimizing import minimize_rows, sigmoid


class SparseRows(NamedTuple):
    """A CSR-style matrix: ``places`` holds each row's distinct feature indices and ``values`` the flattened values."""

    places: Ragged
    values: np.ndarray

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "SparseRows":
        rows, cols = np.nonzero(matrix)
        return cls(
            Ragged(cols, lengths_to_offsets(np.count_nonzero(matrix, axis=1))),
            matrix[rows, cols],
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.places.take(rows),
            Ragged(self.values, self.places.offsets).take(rows).values,
        )


class FactorizationMachine(NamedTuple):
    """A model with log odds ``bias + sum(w[i] x[i]) + sum(dot(v[i], v[j]) x[i] x[j] for i < j)``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, inputs: SparseRows | np.ndarray) -> np.ndarray:
        return self.evaluate(
            inputs if isinstance(inputs, SparseRows) else SparseRows.of_matrix(inputs)
        )[0]

    def probabilities(self, inputs: SparseRows | np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(inputs))

    def evaluate(self, inputs: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds and the weighted sum of factor vectors for each row."""
        unary_terms = np.zeros(inputs.places.row_count)
        sums = np.zeros((inputs.places.row_count, self.factors.shape[1]))
        values_by_row = Ragged(inputs.values, inputs.places.offsets).rows()
        for row, (indices, values) in enumerate(
            zip(inputs.places.rows(), values_by_row)
        ):
            factors = self.factors.take(indices, axis=0)
            sums[row] = values @ factors
            unary_terms[row] = (
                values @ self.weights.take(indices) - (values**2 @ factors**2).sum() / 2
            )
        return self.bias + unary_terms + (sums**2).sum(axis=1) / 2, sums


def fit_machine(
    batches: Iterator[tuple[SparseRows, np.ndarray]],
    prior_odds: float,
    seen: np.ndarray,
    weight_scales: np.ndarray,
    factor_scales: np.ndarray,
    rank: int,
    steps: int,
) -> FactorizationMachine:
    """Minimise the logistic loss over batches of rows and labels. ``seen`` counts the rows containing each feature.

    Parameters have zero-mean normal priors, with the given scales as standard deviations. Each step updates
    only the features in its batch, so a feature's prior penalty is divided among the rows that contain it.
    """
    num_features = len(seen)
    # One row per feature holds its weight and factors, in units of their scales. The last row holds the bias.
    params = 0.1 * np.random.default_rng(0).standard_normal(
        (num_features + 1, 1 + rank), np.float32
    )
    params[:, 0], params[-1, 0] = 0, prior_odds
    weight_scales, factor_scales = (
        np.float32(np.append(scales, 1)) for scales in (weight_scales, factor_scales)
    )
    prior_weights = np.append(1 / seen, 0)

    def build_model(
        rows: np.ndarray, indices: np.ndarray | slice
    ) -> FactorizationMachine:
        weights = rows[:, 0] * weight_scales[indices]
        factors = rows[:, 1:] * factor_scales[indices, None]
        return FactorizationMachine(params[-1, 0], weights, factors)

    def compute_gradient(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs, labels = next(batches)
        active, indices = np.unique(
            np.append(inputs.places.values, num_features), return_inverse=True
        )
        indices, values, rows = (
            Ragged(indices[:-1], inputs.places.offsets),
            inputs.values,
            params.take(active, axis=0),
        )
        model = build_model(rows, active)
        log_odds, sums = model.evaluate(SparseRows(indices, values))
        errors = ((sigmoid(log_odds) - labels) / len(labels)).repeat(
            indices.lengths
        ) * values

        def sum_by_feature(addends: np.ndarray | None) -> np.ndarray:
            return np.bincount(indices.values, addends, len(active)).astype(np.float32)

        grads = np.column_stack(
            [
                sum_by_feature(errors),
                *(
                    sum_by_feature(errors * col.repeat(indices.lengths))
                    for col in sums.T
                ),
            ]
        )
        grads[:, 0] *= weight_scales[active]
        grads[:, 1:] -= sum_by_feature(errors * values)[:, None] * model.factors
        grads[:, 1:] *= factor_scales[active, None]
        grads += (
            rows
            * np.float32(sum_by_feature(None) * prior_weights[active] / len(labels))[
                :, None
            ]
        )
        grads[-1, 0] = (sigmoid(log_odds) - labels).mean()
        return active, grads

    minimize_rows(compute_gradient, params, steps, rate=0.1)
    return build_model(params[:num_features], slice(num_features))
