"""Exact similarity grouping of a block of sets with a signature tree.

Sets are ordered by size and form the leaves.  Each node holds the bitmap of
all tokens below it, OR-combined, and the range of set sizes.  Walking pairs of
nodes from the root, a pair is left out if its size ranges cannot meet the
threshold, if the bitmaps allow too small an overlap, or if everything below
is one group already.  Pairs of leaves that remain are counted exactly.
"""

from __future__ import annotations

import numpy as np

LEAF = 64
COLUMNS = 16_384  # tokens counted at once


def _bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap per set, and how many of its tokens share a bit with another one."""
    bits = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(sizes))), 8, 13))
    maps = np.zeros((len(sets), bits), bool)
    for row, tokens in zip(maps, sets):
        row[(tokens & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(maps, axis=1).view(np.uint64), sizes - maps.sum(axis=1)


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of every set of a with every set of b."""
    flat = [np.concatenate(x) for x in (a, b)]
    rows = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b)]
    shared = np.intersect1d(*flat)
    counts = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(shared), COLUMNS):
        part = shared[at:at + COLUMNS]
        sides = []
        for tokens, row, n in zip(flat, rows, (len(a), len(b))):
            place = np.minimum(np.searchsorted(part, tokens), len(part) - 1)
            hit = part[place] == tokens
            side = np.zeros((n, len(part)), np.float32)
            side[row[hit], place[hit]] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts.astype(np.int64)


def grouped(sets: list[np.ndarray], num: int, den: int, groups: np.ndarray | None = None) -> np.ndarray:
    """A group number per set; sets with den x |a & b| >= num x |a | b| share one, and so on through others.

    sets: sorted distinct uint64 tokens, none empty.  groups: known groups to start from.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.lexsort((np.array([s[0] for s in sets]), sizes))
    sets, sizes = [sets[i] for i in order], sizes[order]
    group = np.arange(len(sets)) if groups is None else np.unique(groups, return_inverse=True)[1][order]
    maps, slack = _bitmaps(sets, sizes)

    starts = np.arange(0, len(sets), LEAF)
    levels = [(starts, np.bitwise_or.reduceat(maps, starts), np.maximum.reduceat(slack, starts))]
    while len(levels[-1][0]) > 1:
        starts, below, loose = levels[-1]
        pairs = np.arange(0, len(starts), 2)
        levels.append((starts[pairs], np.bitwise_or.reduceat(below, pairs), np.maximum.reduceat(loose, pairs)))

    def span(level: int, node: int) -> slice:
        starts = levels[level][0]
        return slice(starts[node], starts[node + 1] if node + 1 < len(starts) else len(sets))

    def may_link(level: int, a: int, b: int) -> bool:
        x, y = span(level, a), span(level, b)
        if (low := sizes[y.start]) * num > sizes[x.stop - 1] * den:
            return False
        here = group[x.start]
        if (group[x] == here).all() and (group[y] == here).all():
            return False
        _, maps, slack = levels[level]
        most = int(np.bitwise_count(maps[a] & maps[b]).sum()) + min(slack[a], slack[b])
        return most * (num + den) >= num * (sizes[x.start] + low)

    pending = [(len(levels) - 1, 0, 0)]
    while pending:
        level, a, b = pending.pop()  # a <= b, so a's sets are not larger
        if not may_link(level, a, b):
            continue
        if level:
            n = len(levels[level - 1][0])
            pending += [(level - 1, i, j) for i in (2 * a, 2 * a + 1) for j in (2 * b, 2 * b + 1) if i <= j < n]
            continue
        x, y = span(0, a), span(0, b)
        both = _overlaps(sets[x], sets[y])
        either = sizes[x][:, None] + sizes[y][None, :] - both
        for i, j in zip(*np.nonzero(both * den >= either * num)):
            one, other = group[x.start + i], group[y.start + j]
            if one != other:
                group[group == other] = one
    result = np.empty(len(sets), np.int64)
    result[order] = group
    return result
