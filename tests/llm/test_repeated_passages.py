"""Passage removal against a plain version of its rule, on texts made up for the test."""

import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import repeated_passages as rp

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 500, words))


def plain(rows, size):
    """(key, words, removed, kept text) per row, by a set of all windows in order."""
    seen, out = set(), Counter()
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "")):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        out[key, len(words), sum(gone), None if text is None else " ".join(w for w, g in zip(words, gone) if not g)] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    shared, long = prose(1, 45), prose(2, 2000)
    texts = [prose(10 + i, 30 + i) for i in range(20)]
    texts += [f"{prose(40 + i, 12)}\n{shared}\t {prose(70 + i, 15)}" for i in range(25)]  # a passage in many texts
    texts += [long] * 6 + [long.replace("w7 ", "other ")] + ["x " * 300, "x " * 19, "x " * 20, "Ä " * 25, "ä " * 25]
    texts += [None, "", " \n", "one", f"{shared} {shared}"]
    rows = list(enumerate(texts))
    return rows + [rows[3], (3, prose(11, 31)), (None, texts[5]), (None, None)]


@pytest.mark.parametrize("block, group, shard", [(4_000_000, 4_000_000, 1_000_000), (2_000, 300, 50)])
def test_equals_a_plain_scan(spark, rows, monkeypatch, block, group, shard):
    for name, value in (("BLOCK_BYTES", block), ("GROUP_SUFFIXES", group), ("SHARD_ANCHORS", shard)):
        monkeypatch.setattr(rp, name, value)
    df = spark.createDataFrame([(*r, 5, "mine") for r in rows], "doc_id long, text string, n_words int, block string").repartition(4)
    out = rp.remove_repeated_passages(df)
    assert out.columns == ["doc_id", "text", "block", "n_words", "n_removed"]
    found = out.collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == plain(rows, 20)
    assert {r.block for r in found} == {"mine"}


def test_other_lengths_and_no_rows(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = rp.remove_repeated_passages(df, min_words=7).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == plain(rows, 7)
    assert rp.remove_repeated_passages(df.limit(0)).count() == 0


def test_window_hashes_tell_windows_apart():
    words = np.random.default_rng(0).integers(0, 3, 400).astype(np.uint64)
    for size in (1, 5, 6, 20, 31, 400, 401):
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        hashes = rp.window_hashes(words, size).tolist()
        assert len(hashes) == len(windows) and len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_groups_are_bounded_by_longer_prefixes():
    counts = np.array([5, 900, 3, 4, 0, 250, 8])
    first, spread = rp.group_plan(counts, 100)
    assert spread.tolist() == [1, 9, 1, 1, 1, 3, 1]
    groups = [set(range(f, f + s)) for f, s in zip(first, spread)]
    assert not groups[1] & groups[5] and all(not groups[0] & groups[i] for i in (1, 5))
