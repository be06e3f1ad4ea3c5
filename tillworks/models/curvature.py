"""The Hessian of a panel regression, stored as sparse components and never materialized as a full dense matrix."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Standard errors are computed in blocks of this many events, plus the same number of neighbours on either side.
_BLOCK_SIZE = 256
_ROWS_PER_PRODUCT = 4096
_TOLERANCE = 1e-7


class SparseEntries(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Hessian:
    """The positive definite matrix ``products - levels' levels + ridge * I`` over ``size`` features.

    ``products`` has an entry for features that co-occur on a day, and ``levels`` one for each event in each series.
    """

    products: SparseEntries
    levels: SparseEntries
    ridge: float
    size: int

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        products, levels = self.products, self.levels
        by_series = np.bincount(levels.rows, levels.values * vector[levels.columns])
        products_term = np.bincount(
            products.rows, products.values * vector[products.columns], self.size
        )
        levels_term = np.bincount(
            levels.columns, levels.values * by_series[levels.rows], self.size
        )
        return products_term - levels_term + self.ridge * vector

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``self @ x = rhs`` by conjugate gradients with a diagonal preconditioner."""
        is_diagonal = self.products.rows == self.products.columns
        preconditioner = 1 / (
            np.bincount(
                self.products.rows[is_diagonal],
                self.products.values[is_diagonal],
                self.size,
            )
            + self.ridge
        )
        solution = np.zeros(self.size)
        residual = rhs
        direction = rhs * preconditioner
        for _ in range(100 * self.size):
            if np.abs(residual).max() <= _TOLERANCE:
                return solution
            matvec = self @ direction
            residual_norm_sq = residual**2 @ preconditioner
            step_size = residual_norm_sq / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            direction = (
                residual * preconditioner
                + (residual**2 @ preconditioner) / residual_norm_sq * direction
            )
        raise ArithmeticError("The Newton step did not converge")

    def _among(self, features: np.ndarray) -> np.ndarray:
        """Return the dense submatrix for the given features."""
        block_indices = np.full(self.size, -1)
        block_indices[features] = np.arange(len(features))
        block = self.ridge * np.eye(len(features))
        rows = block_indices[self.products.rows]
        columns = block_indices[self.products.columns]
        mask = (rows >= 0) & (columns >= 0)
        block[rows[mask], columns[mask]] += self.products.values[mask]
        columns, (chunk_ids, rows) = block_indices[self.levels.columns], np.divmod(
            self.levels.rows, _ROWS_PER_PRODUCT
        )
        for chunk_id in np.unique(chunk_ids[columns >= 0]):
            mask = (chunk_ids == chunk_id) & (columns >= 0)
            levels = np.zeros((rows[mask].max() + 1, len(features)))
            levels[rows[mask], columns[mask]] = self.levels.values[mask]
            block -= levels.T @ levels
        return block

    def inverse_diagonal(self, n_shared: int) -> np.ndarray:
        """Approximate the coefficient variances (the diagonal of the inverse) block by block.

        Each block is inverted with its neighbours and the first ``n_shared`` features; all others are held fixed.
        """
        variances = np.empty(self.size)
        for start in range(0, self.size, _BLOCK_SIZE):
            features = np.union1d(
                range(n_shared),
                range(
                    max(0, start - _BLOCK_SIZE), min(self.size, start + 2 * _BLOCK_SIZE)
                ),
            )
            in_block = (features >= start) & (features < start + _BLOCK_SIZE)
            variances[features[in_block]] = np.linalg.inv(
                self._among(features)
            ).diagonal()[in_block]
        return variances
