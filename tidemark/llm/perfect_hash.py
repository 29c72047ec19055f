"""A minimal perfect hash over 64-bit keys, with a fingerprint and a count per key.

Keys are hashed to twice as many places; those alone in theirs are settled, the
others try again on the next level.  A key's slot is the rank of its place
among all settled ones.  That takes about 4 bits a key; a fingerprint tells
keys that were never put in.
"""

from __future__ import annotations

import numpy as np

COUNT_CAP = 65_535


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each uint64 key."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1_000) >> np.uint64(32)).astype(np.uint32)


class CountIndex:
    """Counts of distinct keys; counts above `COUNT_CAP` are kept as `COUNT_CAP`."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray):
        self.levels, self.fingerprints, self.counts = levels, fingerprints, counts
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(np.cumsum(bits, dtype=np.int32) + (before - 1))
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountIndex:
        """keys: distinct uint64."""
        levels, left = [], keys
        while len(left):
            places = (mixed(left, len(levels)) % np.uint64(2 * len(left) + 1)).astype(np.int64)
            alone = np.bincount(places, minlength=2 * len(left) + 1) == 1
            levels.append(alone)
            left = left[~alone[places]]
        index = cls(levels, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint16))
        slots = index._slots(keys)
        index.fingerprints[slots] = _fingerprint(keys)
        index.counts[slots] = np.minimum(counts, COUNT_CAP)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that no level knows."""
        slots, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for seed, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = (mixed(keys[open_], seed) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[places]
            slots[open_[hit]] = ranks[places[hit]]
            open_ = open_[~hit]
        return slots

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for keys not in the index."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == _fingerprint(keys[known])
        found = np.zeros(len(keys), np.int64)
        found[known] = self.counts[slots[known]]
        return found

    def to_parts(self) -> dict:
        return {"sizes": [len(x) for x in self.levels], "levels": [np.packbits(x).tobytes() for x in self.levels],
                "fingerprints": self.fingerprints.tobytes(), "counts": self.counts.tobytes()}

    @classmethod
    def from_parts(cls, parts: dict) -> CountIndex:
        levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool)
                  for n, b in zip(parts["sizes"], parts["levels"])]
        return cls(levels, np.frombuffer(parts["fingerprints"], np.uint32), np.frombuffer(parts["counts"], np.uint16))
