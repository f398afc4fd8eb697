"""Strings that share their beginnings, compared by their longest common prefix."""

from __future__ import annotations

from collections.abc import Iterable

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class EditPaths:
    """Strings as nodes of a tree: each adds a letter to its parent's string. Node 0 is the empty string.

    A node knows one far ancestor besides its parent, at skew-binary distances, and
    a rolling hash of its whole string. So any ancestor, and the place where two
    strings part, are found in logarithmic time.
    """

    def __init__(self) -> None:
        self._parent, self._far, self._depth, self._letter, self._hash = [0], [0], [0], [""], [0]

    def add(self, node: int, letter: str) -> int:
        if not letter:
            return node
        far, depth = self._far[node], self._depth
        same_step = depth[node] - depth[far] == depth[far] - depth[self._far[far]]
        self._far.append(self._far[far] if same_step else node)
        self._parent.append(node)
        depth.append(depth[node] + 1)
        self._letter.append(letter)
        self._hash.append((self._hash[node] * _BASE + ord(letter)) % _MODULUS)
        return len(depth) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self._letter[node])
            node = self._parent[node]
        return "".join(reversed(letters))

    def _same(self, a: int, b: int) -> bool:
        """Whether two nodes of one depth hold the same string; equal hashes are verified letter by letter."""
        if self._hash[a] != self._hash[b]:
            return False
        while a != b:
            if self._letter[a] != self._letter[b]:
                return False
            a, b = self._parent[a], self._parent[b]
        return True

    def _ancestor(self, node: int, depth: int) -> int:
        while self._depth[node] > depth:
            node = self._far[node] if self._depth[self._far[node]] >= depth else self._parent[node]
        return node

    def lesser(self, a: int, b: int) -> int:
        """The node with the smaller string in ASCII order; a prefix is smaller than what goes on from it."""
        depth = min(self._depth[a], self._depth[b])
        x, y = self._ancestor(a, depth), self._ancestor(b, depth)
        if self._same(x, y):
            return a if self._depth[a] == depth else b
        while not self._same(self._parent[x], self._parent[y]):
            if self._same(self._far[x], self._far[y]):
                x, y = self._parent[x], self._parent[y]
            else:
                x, y = self._far[x], self._far[y]
        return a if self._letter[x] < self._letter[y] else b

    def best(self, offers: Iterable[tuple[int, int, str]]) -> tuple[int, int]:
        """The cheapest of ``(cost, node, next letter)``, ties by string, as cost and node."""
        offers = list(offers)
        cost = min(offers)[0]
        chosen = None
        for other, node, letter in offers:
            if other == cost:
                node = self.add(node, letter)
                chosen = node if chosen is None else self.lesser(chosen, node)
        return cost, chosen
