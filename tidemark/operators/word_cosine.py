"""Texts that share many words, found without a table of all pairs.

Any two texts may share a common word, so pairs that share one grow with the square of
the texts.  Here both sides are cut into blocks, and each pair of blocks is scored in one
task.  Only pairs above the threshold leave it, and of those only the best of each query
if a number is given.  What is shuffled are the words, once for each block of the other side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUERY_BLOCK = 65_536  # queries are short
TEXT_BLOCK = 16_384
COMMON = 0.25  # share of a block's texts from which a word's weights are kept for all of them
STRIDE = 64  # so many scores stand for one another: only the largest is looked at first


def _weights(words: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and weight of each distinct word of a row; the weights are counts scaled to unit length."""
    rows, flat = np.repeat(np.arange(len(words)), words.map(len)), np.concatenate(words.to_list())
    order = np.lexsort((flat, rows))
    rows, flat = rows[order], flat[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (flat[1:] != flat[:-1])])
    count = np.diff(np.r_[first, len(flat)]).astype("float64")
    length = np.sqrt(np.bincount(rows[first], count * count))
    return rows[first], flat[first], count / length[rows[first]]


def _scores(queries: pd.Series, texts: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    """Each query's number with its cosine to every text, padded with zeros to whole strides."""
    text, word, weight = _weights(texts)
    order = np.argsort(word, kind="stable")
    text, weight = text[order], weight[order]
    known, start = np.unique(word[order], return_index=True)
    end, size = np.r_[start[1:], len(text)], -(-len(texts) // STRIDE) * STRIDE
    held = [slice(a, b) for a, b in zip(start.tolist(), end.tolist())]
    common = {w: np.bincount(text[held[w]], weight[held[w]], size) for w in np.flatnonzero(end - start > size * COMMON).tolist()}
    query, asked, share = _weights(queries)
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    shared = known[at] == asked
    query, at, share = query[shared], at[shared], share[shared]
    number, begin = np.unique(query, return_index=True)
    for q, low, high in zip(number.tolist(), begin.tolist(), [*begin[1:].tolist(), len(query)]):
        words = list(zip(at[low:high].tolist(), share[low:high].tolist()))
        rare = [(held[w], s) for w, s in words if w not in common]
        scores = np.bincount(np.concatenate([text[h] for h, _ in rare]), np.concatenate([weight[h] * s for h, s in rare]), size) if rare else np.zeros(size)
        for w, s in words:
            if w in common:
                scores += common[w] * s
        yield q, scores


def _above(scores: np.ndarray, ids: np.ndarray, threshold: float, k: int | None) -> np.ndarray:
    """Places of the scores above the threshold, or of the `k` best of them, ties to the smaller id."""
    if k is None:
        return np.flatnonzero(scores > threshold)
    largest = scores.reshape(STRIDE, -1).max(axis=0)
    least = np.partition(largest, -k)[-k] if len(largest) > k else 0.0  # k of them reach it, so the k best do
    found = np.flatnonzero(scores >= max(least, threshold))
    found = found[scores[found] > threshold]
    return found[np.lexsort((ids[found], -scores[found]))][:k] if len(found) > 1 else found


def _hashed(df: DataFrame, key: str, words: str) -> DataFrame:
    """One row per key with the 64-bit hashes of its words; keys without words are left out."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    rows = df.where(F.col(key).isNotNull() & (F.size(words) > 0)).select(key, hashes.alias("_words"))
    return rows.groupBy(key).agg(F.flatten(F.collect_list("_words")).alias("_words"))


def word_cosine_pairs(queries: DataFrame, qkey: str, texts: DataFrame, tkey: str, words: str, threshold: float,
                      k: int | None = None) -> DataFrame:
    """(query, text, similarity) of all pairs whose word counts have a cosine above `threshold` (0 or more).

    Both frames have an array of words in the column `words`.  With `k`, a query keeps at least
    its `k` best pairs, and at most that many for each block of texts; rank them to cut the rest.
    """
    asked, known = _hashed(queries, qkey, words), _hashed(texts, tkey, words)
    query_blocks, text_blocks = max(1, -(-queries.count() // QUERY_BLOCK)), max(1, -(-texts.count() // TEXT_BLOCK))
    dealt = lambda df, key, own, blocks, other, others: df.select(
        "*", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))
    left = dealt(asked, qkey, "_query", query_blocks, "_text", text_blocks)
    right = dealt(known, tkey, "_text", text_blocks, "_query", query_blocks)

    def score(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        rows, places, similar = [np.empty(0, "int64")], [np.empty(0, "int64")], [np.empty(0)]
        if len(some) and len(others):
            ids = others[tkey].to_numpy()
            for q, scores in _scores(some["_words"], others["_words"]):
                found = _above(scores, ids, threshold, k)
                if len(found):
                    rows.append(np.full(len(found), q))
                    places.append(found)
                    similar.append(scores[found])
        return pd.DataFrame({qkey: some[qkey].to_numpy()[np.concatenate(rows)], tkey: others[tkey].to_numpy()[np.concatenate(places)],
                             "similarity": np.concatenate(similar)})

    schema = T.StructType([asked.schema[qkey], known.schema[tkey], T.StructField("similarity", T.DoubleType())])
    return left.groupBy("_query", "_text").cogroup(right.groupBy("_query", "_text")).applyInPandas(score, schema)
