"""Strings that share their prefixes, for searches that compare many long candidates.

A string is a node: its last letter and the node before it.  Nodes also keep
their ancestors 1, 2, 4, ... letters back and a rolling hash, so that the longest
common prefix of two strings is found in a logarithmic number of steps.  What
equal hashes claim is verified letter by letter, once for any pair of nodes.
"""

from __future__ import annotations

_BASE, _MOD = 911382323, (1 << 61) - 1


class Paths:
    """Nodes 0, 1, ...; node 0 is the empty string."""

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes, self.back = [""], [0], [0], [[]]
        self._same: set[tuple[int, int]] = set()

    def add(self, node: int, letter: str) -> int:
        new, up = len(self.letters), [node]
        # the ancestor 2^(j+1) back is the one 2^j back of the one 2^j back
        while len(up) <= len(self.back[up[-1]]):
            up.append(self.back[up[-1]][len(up) - 1])
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % _MOD)
        self.back.append(up)
        return new

    def cut(self, node: int, depth: int) -> int:
        """The node of the string's first `depth` letters."""
        while self.depths[node] > depth:
            node = self.back[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def _verified(self, a: int, b: int) -> tuple[int, int] | None:
        """None if both strings are equal, else the nodes at their first differing letter."""
        walked, differ = [], None
        while a != b and (a, b) not in self._same:
            walked.append((a, b))
            if self.letters[a] != self.letters[b]:
                differ = a, b
            a, b = self.back[a][0], self.back[b][0]
        if differ is None:
            self._same.update(walked)
        return differ

    def less(self, a: int, b: int) -> bool:
        """Whether string `a` comes before string `b`; a prefix comes before what it starts."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.cut(a, depth), self.cut(b, depth)
        if x != y and self.hashes[x] != self.hashes[y]:
            for step in reversed(range(len(self.back[x]))):
                if step < len(self.back[x]) and self.hashes[self.back[x][step]] != self.hashes[self.back[y][step]]:
                    x, y = self.back[x][step], self.back[y][step]
            differ = self._verified(self.back[x][0], self.back[y][0]) or (x, y)
        else:
            differ = self._verified(x, y)
        if differ is None:
            return self.depths[a] < self.depths[b]
        return self.letters[differ[0]] < self.letters[differ[1]]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.back[node][0]
        return "".join(reversed(letters))
