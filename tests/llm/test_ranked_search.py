"""Ranked search against scores computed one by one, on texts made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import ranked_search
from tidemark.llm.postings import BLOCK, Postings

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain(docs, queries, k):
    counts = [(key, Counter(terms(text))) for key, text in docs if key is not None and text is not None]
    counts = [(key, c) for key, c in counts if c]
    total, df = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in queries:
        scores = []
        for key, held in counts:
            m = 75 + 25 * sum(held.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m))
                        for t in terms(text) if held[t])
            if score:
                scores.append((-score, key))
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def docs():
    rng = np.random.default_rng(4)
    texts = [" ".join(f"t{int(x)}" for x in rng.zipf(1.3, rng.integers(1, 60)) % 400) for _ in range(700)]
    texts += [texts[0]] * 30 + [None, "", "...", "T1 t1 É é É", "t2 " * 70_000, "a_b-c"]
    return [(3 * i % 1009, t) for i, t in enumerate(texts)] + [(None, "t1"), (5, "t1 t1 t3"), (5, "t1 t1 t3")]


@pytest.mark.parametrize("shard, queries_at_once", [(16_000_000, 1_000), (6_000, 3)])
def test_equals_scores_one_by_one(spark, docs, monkeypatch, shard, queries_at_once):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", queries_at_once)
    queries = [(1, "t1 t2, t3"), (2, "T1 t1 t399 nowhere"), (3, None), (4, "é"), (5, ""), (6, docs[0][1]), (7, "t1"), (8, "A b c t17 t5")]
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    index.cache()
    hits = ranked_search.search(index, spark.createDataFrame(queries + [queries[0]], "item_id long, text string"), k=9)
    assert hits.columns == ["query", "doc", "score", "rank"]
    assert Counter((r["query"], r["rank"], r.doc, r.score) for r in hits.collect()) == Counter(plain(docs, queries, 9))


def test_nothing_to_search(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "t")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(docs), queries).count() == 0
    index = ranked_search.build_index(spark.createDataFrame([(1, "t")], "doc_id long, text string"))
    assert ranked_search.search(index, queries.limit(0)).count() == 0


def test_posting_lists_come_back():
    rng = np.random.default_rng(1)
    lists = {7: np.arange(0, 100_000, 3), 2**63 + 5: np.array([99_999]), 9: np.array([0, 70_000]), 11: np.arange(2 * BLOCK)}
    names = sorted(lists)
    docs = np.concatenate([lists[n] for n in names])
    counts = rng.integers(1, 300, len(docs))
    counts[5] = 90_000
    built = Postings.build(np.repeat(np.array(names, np.uint64), [len(lists[n]) for n in names]), docs, counts, np.full(100_000, 9))
    at = 0
    for found, name in zip(built.find(np.array(names, np.uint64)), names):
        blocks = built.blocks(found)
        got = [built.unpack(b) for b in range(blocks.start, blocks.stop)]
        assert np.array_equal(np.concatenate([d for d, _ in got]), lists[name])
        assert np.array_equal(np.concatenate([c for _, c in got]), counts[at:at + len(lists[name])])
        at += len(lists[name])
    assert built.find(np.array([8], np.uint64)).tolist() == [-1]
