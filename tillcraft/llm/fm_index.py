"""An FM-index over a sequence of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

from tillcraft.llm.blocks import ragged_index


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    width = 1
    while n:
        behind = np.zeros(n, np.int64)
        behind[:max(n - width, 0)] = rank[width:]
        order = np.argsort(key := rank * (n + 2) + behind, kind="stable")
        key = key[order]
        rank[order] = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]]))
        if rank[order[-1]] == n:
            return order
        width *= 2
    return np.zeros(0, np.int64)


class WaveletMatrix:
    """Ranks of any symbol in a sequence, with one bit vector for each bit of the symbols."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(values.max(initial=1)).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            zeros = len(values) - int(before[-1])
            self._levels.append((bit, before, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end position."""
        begins = np.zeros_like(ends)
        for bit, before, zeros in self._levels:
            one = (symbols >> bit) & 1 == 1
            begins = np.where(one, zeros + before[begins], begins - before[begins])
            ends = np.where(one, zeros + before[ends], ends - before[ends])
        return ends - begins


class FMIndex:
    """Backward search over positive symbols; every ``sample``-th text position is kept to locate matches."""

    def __init__(self, text: np.ndarray, sample: int = 8) -> None:
        text = np.concatenate([text.astype(np.int64), [0]])  # 0 ends the text
        order = suffix_order(text)
        self._last = text[order - 1]  # the Burrows-Wheeler transform
        self._ranks = WaveletMatrix(self._last)
        self._before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._sampled = np.where(order % sample == 0, order, -1)

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._before[symbols] + self._ranks.rank(symbols, rows)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of equally long patterns, one in each row: pattern numbers and text positions."""
        which = np.flatnonzero((patterns < len(self._before) - 1).all(axis=1))
        first, last = np.zeros(len(which), np.int64), np.full(len(which), len(self._last), np.int64)
        for at in range(patterns.shape[1] - 1, -1, -1):
            symbols = patterns[which, at]
            first, last = self._step(symbols, first), self._step(symbols, last)
            alive = first < last
            which, first, last = which[alive], first[alive], last[alive]
        rows = ragged_index(first, last - first)
        found, steps, open_ = np.full(len(rows), -1, np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self._sampled[rows]
            found[open_[known >= 0]] = known[known >= 0] + steps
            open_, rows = open_[known < 0], rows[known < 0]
            rows, steps = self._step(self._last[rows], rows), steps + 1
        return np.repeat(which, last - first), found
