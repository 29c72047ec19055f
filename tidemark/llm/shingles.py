"""Sets of word n-grams as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z in lower case
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_BYTE = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _up_to(n: int) -> np.ndarray:
    """Powers of the step and of its inverse (modulo 2 ** 64)."""
    global _powers
    if _powers.shape[1] < n:
        grown = np.empty((2, n), np.uint64)
        grown[0], grown[1] = _STEP, _BACK
        grown[:, 0] = 1
        _powers = np.cumprod(grown, axis=1)
    return _powers


def word_hashes(text: str) -> np.ndarray:
    """A hash per word, in order; words are runs without ASCII white space, A-Z folded."""
    data = np.frombuffer(text.encode().translate(_FOLD) + b" ", np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, back = _up_to(len(data))[:, :len(data)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up)])
    return _mix((sums[ends] - sums[starts]) * back[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct `size`-word shingles; a shorter text is one shingle, a text without words none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = _mix(out * _STEP + words[i:len(words) - size + 1 + i])
    return np.unique(out)
