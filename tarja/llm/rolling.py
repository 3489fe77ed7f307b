"""Hashes of many ranges of one text at once, from one pass over its bytes."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHasher:
    """Polynomial hashes modulo 2**64; equal bytes hash alike wherever they stand."""

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.powers = np.cumprod(np.full(size, BASE)) * INVERSE
        self.inverses = np.cumprod(np.full(size, INVERSE)) * BASE

    def sums(self, data: np.ndarray) -> np.ndarray:
        """What ``ranges`` needs to know about the bytes ``data``."""
        if len(data) >= len(self.powers):
            self._grow(2 * len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to each end."""
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])
