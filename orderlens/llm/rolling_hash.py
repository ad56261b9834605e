"""Hashes of all byte stretches of a buffer by whole-array arithmetic."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class RollingHash:
    """64-bit polynomial hashes of stretches of ``data``, each from sums over all bytes before."""

    _forward = _powers(_BASE, 1)
    _back = _powers(_INVERSE, 1)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(RollingHash._forward) < n:
            RollingHash._forward, RollingHash._back = _powers(_BASE, n), _powers(_INVERSE, n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * RollingHash._forward[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` up to ``end``, equal for equal bytes at any place."""
        return mixed((self.sums[end] - self.sums[start]) * RollingHash._back[start])

    def of_length(self, length: int) -> np.ndarray:
        """The hash at every place where ``length`` bytes are left."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * RollingHash._back[:n])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the low bits of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values
