"""Compressed posting lists of one shard of documents, with bounds per block.

A list is cut into blocks of 128 postings.  A block holds the gaps between its
documents and their term counts in as few bytes as its largest value needs, and
keeps outside them its first document, its largest term count and its shortest
document, which together bound the score of anything inside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 128


@dataclass
class Postings:
    terms: np.ndarray  # sorted hashes
    sizes: np.ndarray  # documents per term
    widths: np.ndarray  # from here on per block: bytes per value
    firsts: np.ndarray
    peaks: np.ndarray
    shortest: np.ndarray
    packed: np.ndarray  # bytes of all blocks in a row

    TYPES = {"terms": np.uint64, "sizes": np.uint32, "widths": np.uint8, "firsts": np.uint32, "peaks": np.uint32,
             "shortest": np.uint32, "packed": np.uint8}

    @classmethod
    def build(cls, terms: np.ndarray, docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> Postings:
        """From one entry per term and document, sorted by both; `lengths` has the terms of every document."""
        starts = np.flatnonzero(np.diff(terms, prepend=~terms[:1]))
        sizes = np.diff(np.append(starts, len(terms)))
        place = np.arange(len(terms)) - np.repeat(starts, sizes)
        heads = np.flatnonzero(place % BLOCK == 0)
        held = np.diff(np.append(heads, len(terms)))
        gaps = np.diff(docs, prepend=docs[:1])
        gaps[heads] = 0
        if not len(heads):
            return cls(**{k: np.zeros(0, t) for k, t in cls.TYPES.items()})
        peaks = np.maximum.reduceat(counts, heads)
        largest = np.maximum(np.maximum.reduceat(gaps, heads), peaks)
        widths = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))
        offsets = np.cumsum(2 * widths * held) - 2 * widths * held
        packed = np.zeros(int((2 * widths * held).sum()), np.uint8)
        for width in (1, 2, 4):
            mine = np.flatnonzero(np.repeat(widths == width, held))
            block = np.repeat(np.arange(len(heads)), held)[mine]
            at = offsets[block] + width * (mine - heads[block])
            for byte in range(width):
                packed[at + byte] = gaps[mine] >> (8 * byte) & 255
                packed[at + width * held[block] + byte] = counts[mine] >> (8 * byte) & 255
        found = {"terms": terms[starts], "sizes": sizes, "widths": widths, "firsts": docs[heads], "peaks": peaks,
                 "shortest": np.minimum.reduceat(lengths[docs], heads), "packed": packed}
        return cls(**{k: v.astype(cls.TYPES[k]) for k, v in found.items()})

    def __post_init__(self) -> None:
        blocks = -(-self.sizes.astype(np.int64) // BLOCK)
        self._lists = np.concatenate([[0], np.cumsum(blocks)])
        self._held = np.full(len(self.widths), BLOCK, np.int64)
        self._held[self._lists[1:] - 1] = self.sizes - BLOCK * (blocks - 1)
        self._offsets = np.concatenate([[0], np.cumsum(2 * self.widths.astype(np.int64) * self._held)])

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The list of each term, or -1."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def blocks(self, found: int) -> slice:
        return slice(int(self._lists[found]), int(self._lists[found + 1]))

    def unpack(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and term counts of a block."""
        values = self.packed[self._offsets[block]:self._offsets[block + 1]].view(f"<u{self.widths[block]}").astype(np.int64)
        half = len(values) // 2
        return np.cumsum(values[:half]) + int(self.firsts[block]), values[half:]
