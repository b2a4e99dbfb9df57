"""A keyed permutation of 0 .. n - 1 that tasks can evaluate at any index without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

from tallyloom.llm.ragged import splitmix64_finalize

ROUNDS = 8


class FeistelPermutation:
    """A Feistel network over the smallest even bit width that can represent ``size`` values.

    Out-of-range results are fed back in until they are in range (cycle-walking), which keeps
    the mapping bijective and takes at most four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._mask = (1 << self._half_bits) - 1
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys)
        )

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys[::-1])
        )

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for round_key in round_keys:
            left, right = right, left ^ (
                splitmix64_finalize(right ^ round_key) & self._mask
            )
        return right << self._half_bits | left
