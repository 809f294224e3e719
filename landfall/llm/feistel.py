"""A keyed permutation of ``0 .. size - 1`` that can be evaluated at any index without a lookup table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import GOLDEN_RATIO_64, mix64

_NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network permutes the smallest domain of 4**k values that covers ``size``. Out-of-range results
    are permuted again until they are in range, which takes fewer than four passes on average.
    """

    size: int
    key: int

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._layer_keys())

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._layer_keys()[::-1])

    def _layer_keys(self) -> np.ndarray:
        key = mix64(np.array([self.key % 2**64], np.uint64))
        return mix64(
            key + np.arange(1, _NUM_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} have a place")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            # Swap the halves at the end so that running the rounds in reverse inverts the network.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
