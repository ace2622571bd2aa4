"""A keyed permutation of an arbitrary integer range, computed independently for each index."""

import hashlib

import numpy as np

_NUM_ROUNDS = 8


class FeistelPermutation:
    """An invertible permutation of 0 to ``size - 1`` that needs no lookup table.

    A Feistel network permutes all integers of a given even bit width. Out-of-range results are
    re-encrypted until they fall in range (cycle-walking; Black and Rogaway, 2002), which takes at
    most four iterations on average. It is intended for shuffling data, not for cryptographic use.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(indices, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"only the numbers from 0 to {self._size - 1} are permuted"
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = 2**self._half_bits - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (_mix64(right + key) & mask)
        return right << self._half_bits | left


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
