"""Find similar vector pairs between two tiles, pruning early with bounds along principal axes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Cumulative energy ratios at which the upper bound on cosine similarity is checked.
ENERGY_THRESHOLDS = (0.4, 0.6, 0.8)
# Block size for multiplying tiles; one square block fits in the CPU cache.
SQUARE = 256
# Bounds are float32; this per-dimension tolerance covers their rounding error.
PRUNING_TOLERANCE = 1e-6


class Vectors:
    """Finite, non-zero vectors stored as a matrix, with shorter vectors zero-padded."""

    def __init__(self, list_array: pa.Array, dimensions: int):
        self.lengths = list_array.value_lengths().to_numpy()
        values = np.zeros((len(list_array), dimensions))
        values[np.arange(dimensions) < self.lengths[:, None]] = (
            list_array.flatten().to_numpy()
        )
        # Scaling by a power of two is exact and prevents overflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.squares = np.einsum("ij,ij->i", self.values, self.values)

    def units(self) -> np.ndarray:
        """Return the L2-normalized vectors."""
        return self.values / np.sqrt(self.squares)[:, None]

    def cosines(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return pairwise float64 cosine similarities, with NaN where dimensions differ."""
        norms = np.sqrt(np.outer(self.squares[rows], self.squares[other_rows]))
        same_length = self.lengths[rows, None] == self.lengths[other_rows]
        return np.where(
            same_length, self.values[rows] @ self.values[other_rows].T / norms, np.nan
        )


class PrincipalAxes:
    """A cosine-preserving rotation that concentrates energy in the leading axes."""

    def __init__(self, moments: np.ndarray):
        eigenvalues, eigenvectors = np.linalg.eigh(moments)
        self.dimensions = len(eigenvectors)
        self.rotation = eigenvectors[:, ::-1]
        energy_ratios = np.cumsum(eigenvalues[::-1]) / eigenvalues.sum()
        self._stops = np.unique(
            np.searchsorted(energy_ratios, ENERGY_THRESHOLDS) + 1
        ).tolist()

    def bound_terms(self, vectors: Vectors) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return two matrices per pruning step whose product tightens the cosine upper bound.

        The bound is the dot product over the axes processed so far, plus the product of the suffix
        norms. Each step adds its axes and the new suffix norms, and subtracts the previous ones.
        """
        rotated = vectors.units() @ self.rotation
        terms = []
        start = 0
        prev_norms = np.zeros((len(rotated), 0))
        for stop in self._stops:
            suffix_norms = np.linalg.norm(rotated[:, stop:], axis=1, keepdims=True)
            new_terms = np.hstack([rotated[:, start:stop], suffix_norms])
            left = np.hstack([new_terms, prev_norms])
            right = np.hstack([new_terms, -prev_norms])
            terms.append((left.astype(np.float32), right.astype(np.float32)))
            start, prev_norms = stop, suffix_norms
        return terms


def find_similar_pairs(
    vectors: Vectors,
    first: np.ndarray,
    second: np.ndarray,
    axes: PrincipalAxes,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i in ``first``, j in ``second``, i < j) with cosine >= ``threshold``."""
    terms = axes.bound_terms(vectors)
    cutoff = threshold - PRUNING_TOLERANCE * (axes.dimensions + len(terms))
    for block in np.split(first, range(SQUARE, len(first), SQUARE)):
        candidates = second[second > block[0]]
        for start in range(0, len(candidates), SQUARE):
            rows, cols = _prune_by_upper_bound(
                terms, block, candidates[start : start + SQUARE], cutoff
            )
            if len(rows):
                is_match = (vectors.cosines(rows, cols) >= threshold) & (
                    rows[:, None] < cols
                )
                left, right = np.nonzero(is_match)
                yield rows[left], cols[right]


def _prune_by_upper_bound(
    terms: list[tuple[np.ndarray, np.ndarray]],
    rows: np.ndarray,
    cols: np.ndarray,
    cutoff: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Iteratively drop a block's rows and columns whose upper bounds are all below ``cutoff``."""
    bounds = None
    for left, right in terms:
        delta = left[rows] @ right[cols].T
        bounds = delta if bounds is None else bounds + delta
        if rows[-1] >= cols[0]:
            bounds[rows[:, None] >= cols] = -np.inf
        row_mask = bounds.max(axis=1) >= cutoff
        rows, bounds = rows[row_mask], bounds[row_mask]
        if not len(rows):
            break
        col_mask = bounds.max(axis=0) >= cutoff
        cols, bounds = cols[col_mask], bounds[:, col_mask]
    return rows, cols
