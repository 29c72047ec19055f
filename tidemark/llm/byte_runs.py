"""Words of many texts at once, as 64-bit hashes, read straight from Arrow's string buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4_000_000

_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)

#: Which bytes of UTF-8 text belong to words, and what each byte counts as.
SPACED = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(2 * n, _STEP, np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown)
    return _powers


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column without nulls, and where each text starts and the last one ends."""
    large = texts.cast(pa.large_string())
    at = np.frombuffer(large.buffers()[1], np.int64)[large.offset:large.offset + len(large) + 1]
    data = large.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), at


def word_runs(texts: pa.Array, inside: np.ndarray, folded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in order: hashes, byte positions as (start, end) rows, and words per text.

    Positions count from the first byte of the first text.  A null text has no words.
    """
    data, at = _buffers(texts.fill_null(""))
    data, at = data[at[0]:at[-1]], at - at[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(len(texts), np.int64)
    within = inside[data]
    first = within.copy()
    first[1:] &= ~within[:-1]
    borders = at[:-1][at[:-1] < len(data)]
    first[borders] = within[borders]  # a word never runs from one text into the next
    starts = np.flatnonzero(first)
    # The word's bytes end where the next word starts or the bytes between words begin.
    sizes = np.add.reduceat(within, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    per_text = np.diff(np.searchsorted(starts, at))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), per_text
    kept = np.flatnonzero(within)
    offset = kept - np.repeat(starts, sizes)
    values = _VALUE[folded[data[kept]]] * _powers_to(int(sizes.max()))[offset]
    hashes = mixed(np.add.reduceat(values, np.cumsum(sizes) - sizes))
    return hashes, np.column_stack([starts, starts + sizes]), per_text


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """Cut a stream of batches into tables with about `size` bytes of text; a longer text is alone in its table."""
    held, room = [], size
    for batch in batches:
        sizes = np.diff(_buffers(batch[column].fill_null(""))[1])
        at = 0
        while at < len(sizes):
            fits = int(np.searchsorted(np.cumsum(sizes[at:]), room, side="right"))
            if fits:
                held.append(batch.slice(at, fits))
                room -= int(sizes[at:at + fits].sum())
                at += fits
            elif held:
                yield pa.Table.from_batches(held)
                held, room = [], size
            else:
                yield pa.Table.from_batches([batch.slice(at, 1)])
                at += 1
    if held:
        yield pa.Table.from_batches(held)
