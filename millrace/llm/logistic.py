"""Logistic regression for training sets of bounded size, such as a sample or a histogram."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 50
GRADIENT_STEPS = 200


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_dense(cls, matrix: np.ndarray) -> SparseMatrix:
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the coefficients that minimise the weighted log loss plus ``penalty / 2`` times their squared L2 norm.

    Uses Newton's method with a conjugate gradient solver and a backtracking line search that halves the step.
    """
    active_features, columns = np.unique(features.columns, return_inverse=True)
    matrix = SparseMatrix(
        features.rows,
        columns,
        features.values,
        (features.shape[0], len(active_features)),
    )

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = matrix.times(coefficients)
        return (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + penalty / 2 * coefficients @ coefficients
        )

    fitted = np.zeros(len(active_features))
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(matrix.times(fitted))
        gradient = (
            matrix.transposed().times(weights * (probabilities - labels))
            + penalty * fitted
        )
        step = _solve_conjugate_gradient(
            matrix, weights * probabilities * (1 - probabilities), penalty, gradient
        )
        if step @ gradient < 1e-9:
            break
        current_loss = compute_loss(fitted)
        while compute_loss(fitted - step) > current_loss:
            step /= 2
        fitted -= step

    coefficients = np.zeros(features.shape[1])
    coefficients[active_features] = fitted
    return coefficients


def _solve_conjugate_gradient(
    matrix: SparseMatrix, curvature: np.ndarray, penalty: float, rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-6 * (rhs @ rhs):
            break
        hessian_product = (
            matrix.transposed().times(curvature * matrix.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
