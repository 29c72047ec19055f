"""Removing passages that repeat across a corpus, found in prefix-partitioned suffix trees.

Every word of a text starts a suffix.  A passage of `min_words` words repeats if
two suffixes share it, that is, if they pass through one internal node of the
suffix tree that lies at least so deep.  The tree is built in parts:

1. Suffixes are split by their first words into groups of bounded size.  The
   prefix is one word where few suffixes start with it, and `LONG_PREFIX` words
   where many do; how many is counted over the whole corpus.
2. Most suffixes are alone: no other text holds the same anchor, the five words
   of least hash within their first `min_words`.  These are leaves at once.
3. Each group's subtree is cut at the depth that counts: suffixes with the same
   first `min_words` words meet in one node.  All but its earliest are repeats.
   Neighbouring repeats run together to maximal ones as words are removed.

Texts lie in blocks, and a block sends one suffix per node, however often it
holds the passage, so a passage in every document stays cheap.  Texts are moved
to their blocks once, and Spark reads that shuffle for each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.byte_runs import AS_IS, SPACED, chunks, mixed, word_runs
from tidemark.sources.tables import read_table

ANCHOR = 5
LONG_PREFIX = 4
GROUP_SUFFIXES = 4_000_000  # before those that are alone leave
BLOCK_BYTES = 4_000_000
SHARD_ANCHORS = 1_000_000
CODES = 4_096  # first words are counted by so many hash values

_LEFT = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each position on, from hashes of windows of 1, 2, 4, ... words."""
    out, length, power, width = None, 0, words, 1
    while True:
        if size & width:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - length)
                out = mixed(out[:max(n, 0)] * _LEFT + power[length:length + max(n, 0)])
            length += width
        if length == size:
            return out
        power = mixed(power[:-width] * _LEFT + power[width:]) if len(power) > width else power[:0]
        width *= 2


def least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of the `size` values from each position on."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values[:0] if rest else values


class Block:
    """The texts of a block in order of their keys, with the hash of every window."""

    def __init__(self, table: pa.Table, key: str, text: str, size: int):
        table = table.append_column("__at", pa.array(np.arange(table.num_rows)))
        order = table.select([key, text, "__at"]).sort_by([(key, "ascending"), (text, "ascending")])["__at"]  # nulls last
        self.table = table.take(order).drop_columns(["__at"])
        self.texts = self.table[text].combine_chunks()
        self.words, self.spans, self.per_text = word_runs(self.texts, SPACED, AS_IS)
        last = np.repeat(np.cumsum(self.per_text), self.per_text)
        self.starts = np.flatnonzero(np.arange(len(self.words)) + size <= last)
        self.windows = window_hashes(self.words, size)[self.starts]
        self.size = size

    def anchors(self) -> np.ndarray:
        grams = window_hashes(self.words, ANCHOR)
        return least(grams, self.size - ANCHOR + 1)[self.starts]


def _prefix_counts(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Bytes of all texts, and how many of their words fall on each code."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = np.zeros(CODES, np.int64), 0
        for table in chunks(batches, text):
            words = word_runs(table[text].combine_chunks(), SPACED, AS_IS)[0]
            counts += np.bincount((words % np.uint64(CODES)).astype(np.int64), minlength=CODES)
            size += table[text].nbytes
        codes = np.append(np.flatnonzero(counts), -1)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(np.append(counts[codes[:-1]], size))], ["code", "n"])

    rows = docs.select(text).mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n")).collect()  # CODES rows at most
    counts, size = np.zeros(CODES, np.int64), 0
    for code, n in rows:
        if code < 0:
            size = n
        else:
            counts[code] = n
    return size, counts


def group_plan(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Per code of a first word: its first group, and over how many groups longer prefixes spread it."""
    spread = np.maximum(1, -(-counts // limit))
    alone = spread > 1
    together = np.cumsum(np.where(alone, 0, counts)) // limit
    first = np.where(alone, int(together[-1]) + 1 + np.cumsum(np.where(alone, spread, 0)) - spread, together)
    return first, spread


def remove_repeated_passages(df: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 20) -> DataFrame:
    """Remove every word within `min_words` words in a row that also start earlier in the corpus.

    Earlier means in a row of smaller `key`, or before in the same text; whether
    a passage repeats is judged on the texts as they came, and words are compared
    as they are.  What is left of a text is joined by single spaces.  Adds
    `n_words` (before) and `n_removed`, which replace columns so named.  A null
    text has no words and stays null.  Rows with a null key come last; those that
    repeat a key are texts of their own, in an order that depends on their text
    alone.  An empty table gives an empty result.
    """
    if min_words <= ANCHOR:
        raise ValueError(f"min_words must be above {ANCHOR}")
    df = df.drop("n_words", "n_removed")
    size, counts = _prefix_counts(df, text)
    first, spread = group_plan(counts, GROUP_SUFFIXES)
    docs = df.withColumn("__block", F.pmod(F.xxhash64(key, text), F.lit(-(-size // BLOCK_BYTES) or 1)))
    shards = int(counts.sum() // 8 // SHARD_ANCHORS) + 1  # about one word in eight starts an anchor

    def anchors(table: pa.Table) -> pa.Table:
        found = np.unique(Block(table, key, text, min_words).anchors())
        return pa.table({"block": np.full(len(found), table["__block"][0].as_py()), "anchor": found.view(np.int64)})

    def shared(table: pa.Table) -> pa.Table:
        _, at, n = np.unique(table["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        return table.filter(pa.array(n[at] > 1)).select(["block", "anchor"])

    def suffixes(table: pa.Table, live: pa.Table) -> pa.Table:
        if not table.num_rows or not live.num_rows:
            return pa.table({"group": [], "node": [], "key": [], "block": []}, schema=leaf)
        block = Block(table, key, text, min_words)
        may = np.flatnonzero(np.isin(block.anchors(), live["anchor"].to_numpy().view(np.uint64)))
        nodes, at = np.unique(block.windows[may], return_index=True)  # the earliest in the block
        start = block.starts[may[at]]
        code = (block.words[start] % np.uint64(CODES)).astype(np.int64)
        longer = (window_hashes(block.words, LONG_PREFIX)[start] >> np.uint64(16)).astype(np.int64)
        text_of = np.searchsorted(np.cumsum(block.per_text), start, side="right")
        keys = block.table[key].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        return pa.table({"group": first[code] + longer % spread[code], "node": nodes.view(np.int64), "key": keys[text_of],
                         "block": np.full(len(at), table["__block"][0].as_py())}, schema=leaf)

    def repeats(table: pa.Table) -> pa.Table:
        nodes, keys, blocks = (table[c].to_numpy() for c in ("node", "key", "block"))
        order = np.lexsort((blocks, keys, nodes))
        later = order[np.flatnonzero(np.diff(nodes[order], prepend=~nodes[order[:1]]) == 0)]
        return pa.table({"block": blocks[later], "node": nodes[later]})

    def cleaned(table: pa.Table, later: pa.Table) -> pa.Table:
        block = Block(table, key, text, min_words)
        repeated = np.ones(len(block.windows), bool)
        repeated[np.unique(block.windows, return_index=True)[1]] = False
        repeated |= np.isin(block.windows, later["node"].to_numpy().view(np.uint64))
        cover = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(cover, block.starts[repeated], 1)
        np.add.at(cover, block.starts[repeated] + min_words, -1)
        kept = np.cumsum(cover[:-1]) == 0
        texts, n_kept = joined(block, kept)
        out = block.table.drop_columns(["__block"])
        out = out.set_column(out.schema.get_field_index(text), text, texts)
        return (out.append_column("n_words", pa.array(block.per_text, pa.int64()))
                .append_column("n_removed", pa.array(block.per_text - n_kept, pa.int64())))

    leaf = pa.schema([("group", pa.int64()), ("node", pa.int64()), ("key", pa.int64()), ("block", pa.int64())])
    live = (docs.groupBy("__block").applyInArrow(anchors, "block long, anchor long")
            .groupBy(F.pmod(F.shiftright("anchor", 8), F.lit(shards))).applyInArrow(shared, "block long, anchor long"))
    leaves = (docs.groupBy("__block").cogroup(live.groupBy("block"))
              .applyInArrow(suffixes, "group long, node long, key long, block long"))
    later = leaves.groupBy("group").applyInArrow(repeats, "block long, node long")
    schema = T.StructType(df.schema.fields + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return docs.groupBy("__block").cogroup(later.groupBy("block")).applyInArrow(cleaned, schema)


def joined(block: Block, kept: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each text's kept words, joined by single spaces, and how many they are; null texts stay null."""
    text_of = np.repeat(np.arange(len(block.per_text)), block.per_text)[kept]
    spans = block.spans[kept]
    sizes = spans[:, 1] - spans[:, 0]
    n_kept = np.bincount(text_of, minlength=len(block.per_text))
    space = np.diff(text_of, prepend=-1) == 0  # before every word but a text's first
    ends = np.cumsum(sizes + space)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    source = pa.concat_arrays([block.texts.fill_null("")]).cast(pa.large_string())
    data = np.frombuffer(source.buffers()[2] or b"", np.uint8)
    step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(ends - sizes, sizes) + step] = data[np.repeat(spans[:, 0], sizes) + step]
    borders = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_kept)])]
    texts = pa.LargeStringArray.from_buffers(len(n_kept), pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(out))
    return pc.if_else(block.texts.is_valid(), texts.cast(pa.string()), pa.scalar(None, pa.string())), n_kept


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages of 20 words or more that stand earlier in the corpus, as a digest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
