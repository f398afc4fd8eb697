"""Hashes of substrings, for many at once."""

from __future__ import annotations

import numpy as np

_PRIME = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = x + np.uint64(salt * 0x632BE59BD9B4E019 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers_of(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:size]


class SubstringHashes:
    """Polynomial hashes, modulo 2^64, of any substring of ``data``, from running sums over its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = self._sums[1:]  # in place, as a long text takes eight times its size here
        np.add(data, np.uint64(1), out=terms)
        terms *= _powers_of(_PRIME, len(data) + 1)[:-1]
        np.cumsum(terms, out=terms)
        self._back = _powers_of(pow(_PRIME, -1, 1 << 64), len(data) + 1)

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[begins]) * self._back[begins])

    def all_of(self, size: int, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The hash of the ``size`` bytes from every position on, as far as they fit, or from ``begin`` up to ``end``."""
        end = len(self._sums) - size if end is None else end
        return mixed((self._sums[begin + size:end + size] - self._sums[begin:end]) * self._back[begin:end])
