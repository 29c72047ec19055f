"""Groups of near-duplicate documents by Jaccard similarity of word shingles.

Signature trees decide exactly which documents are linked; they need
documents that may be linked to lie together.  So each distinct text first gets
min-hash keys, made such that two texts at the threshold share none in fewer
than one of a billion cases.  Texts that share keys, directly or through
others, form a region, and regions are small beside the corpus.  A region is
cut into blocks of bounded size:

1. each block is grouped by its own tree;
2. the largest groups of a region's blocks are compared, which in a region of
   many near copies makes nearly everything one group;
3. what lies outside that group is compared with every block of the region.

Only one of several equal texts takes part, and only texts in regions are read
a second time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import components
from tidemark.llm.perfect_hash import mixed
from tidemark.llm.shingles import shingle_set
from tidemark.llm.signature_tree import grouped
from tidemark.llm.words import WORD
from tidemark.session import staged
from tidemark.sources.tables import read_table

ROWS = 5  # min-hashes a key combines
MISS = 1e-9
BLOCK_CHARS = 8_000_000


def key_count(threshold: float) -> int:
    """Keys needed so that texts at the threshold share one but for `MISS`."""
    return math.ceil(math.log(MISS) / math.log(1 - min(threshold, 0.999) ** ROWS))


def min_hash_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A key per row of odd uint32 factors."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    flat = factors.reshape(-1, 1)
    lows = np.min([(x[at:at + 4096] * flat).min(axis=1) for at in range(0, len(x), 4096)], axis=0).reshape(factors.shape)
    keys = np.zeros(len(factors), np.uint64)
    for i in range(factors.shape[1]):
        keys = mixed(keys ^ lows[:, i].astype(np.uint64), i)
    return mixed(keys + np.arange(len(keys), dtype=np.uint64), ROWS).view(np.int64)


def _features(df: DataFrame, words: int, threshold: float) -> DataFrame:
    """(id, node, text) -> (id, node, size, keys)."""
    factors = np.random.default_rng(5).integers(0, 1 << 31, (key_count(threshold), ROWS), dtype=np.uint32) * 2 + 1
    factors = factors.astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                keys.append(min_hash_keys(shingles, factors) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("node"), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "node", "size", "keys"])

    return df.mapInArrow(run, "id long, node long, size long, keys array<long>")


def _regions(nodes: DataFrame) -> DataFrame:
    """(node, keys) -> (node, region) of all nodes that share a key with another."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    leaders = (keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last"))
               .where("b != last").select("key", "b"))
    edges = keyed.join(leaders.hint("merge"), "key").select(F.col("node").alias("a"), "b")
    return components(edges).withColumnRenamed("root", "region")


def _links(rows: DataFrame, by: list[str], words: int, num: int, den: int) -> DataFrame:
    """Group (node, known, text) within each task's rows: links (a, b) from each node to one of its group."""
    def run(table: pa.Table) -> pa.Table:
        nodes, at = np.unique(table["node"].to_numpy(), return_index=True)
        known, texts = table["known"].to_numpy()[at], table["text"].take(pa.array(at))
        group = grouped([shingle_set(x.as_py(), words) for x in texts], num, den, known)
        first = np.full(group.max() + 1, -1)
        first[group[::-1]] = np.arange(len(group))[::-1]
        return pa.table({"a": nodes, "b": nodes[first[group]]})

    return rows.groupBy(*by).applyInArrow(run, "a long, b long")


def _labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links).withColumnRenamed("root", "known")
    return nodes.join(found, "node", "left").withColumn("known", F.coalesce("known", "node"))


def linked_nodes(texts: DataFrame, words: int, num: int, den: int, block_chars: int) -> DataFrame:
    """(region, node, text) -> links (a, b) that connect exactly what the threshold connects."""
    placed = texts.select("region", "node", F.length("text").alias("chars"))
    blocks = placed.groupBy("region").agg(F.ceil(F.sum("chars") / block_chars).cast("int").alias("blocks"))
    texts = staged(texts.join(blocks, "region")
                   .withColumn("block", F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int"))
                   .withColumn("known", F.col("node")), "near-texts")
    own = staged(_links(texts, ["region", "block"], words, num, den), "near-links")
    large = texts.where("blocks > 1").drop("known")
    if large.isEmpty():
        return own
    spread = large.select("region", "block", "node")
    groups = _labels(spread, own).groupBy("region", "block", "known").agg(F.count("*").alias("n"))
    main = (groups.withColumn("r", F.row_number().over(Window.partitionBy("region", "block").orderBy(F.desc("n"), "known")))
            .where("r = 1").select("region", F.col("known").alias("node")))
    heads = large.join(main, ["region", "node"]).withColumn("known", F.col("node"))
    links = staged(own.union(_links(heads, ["region"], words, num, den)), "near-links")
    labels = staged(_labels(spread, links), "near-labels")
    largest = (labels.groupBy("region", "known").agg(F.count("*").alias("n"))
               .withColumn("r", F.row_number().over(Window.partitionBy("region").orderBy(F.desc("n"), "known")))
               .where("r = 1").select("region", F.col("known").alias("main")))
    known = large.join(labels.select("node", "known"), "node")
    rest = known.join(largest, "region").where("known != main").drop("main")
    parts = (rest.groupBy("region").agg(F.ceil(F.sum(F.length("text")) / block_chars).cast("int").alias("parts")))
    rest = rest.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("node", F.lit("rest")), F.col("parts")).cast("int"))
    cells = ["region", "cell", "part", "node", "known", "text"]
    pairs = (known.join(parts, "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("cell", F.col("block")).select(cells)
             .union(rest.withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(cells)))
    return links.union(_links(pairs, ["region", "cell", "part"], words, num, den))


def _placed(df: DataFrame, text: str, key: str, words: int, num: int, den: int, block_chars: int) -> DataFrame:
    """(id, node, size, root) per row; rows of one group share a root."""
    rows = df.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("node"), F.col(text).alias("text"))
    seen = staged(_features(rows, words, num / den), "near-keys")
    nodes = seen.where("size > 0").groupBy("node").agg(F.first("keys").alias("keys"), F.min("id").alias("first_id"))
    regions = staged(_regions(nodes), "near-regions")
    # Of equal texts one is read.  Its id is part of the join key, so that many copies do not meet in one task.
    # Leaders and regions grow with the corpus, so neither is ever broadcast.
    chosen = regions.join(nodes.select(F.col("node").alias("of"), "first_id"), F.col("node") == F.col("of")).drop("node")
    same = (F.col("node") == F.col("of")) & F.col("id").eqNullSafe(F.col("first_id"))
    texts = rows.join(chosen.hint("merge"), same).groupBy("node", "region").agg(F.first("text").alias("text"))
    roots = components(linked_nodes(texts, words, num, den, block_chars))
    return (seen.select("id", "node", "size").join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))


def near_duplicate_groups(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, num: int = 80,
                          den: int = 100, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(key, n_shingles, component_id) per row: the smallest key reachable over links.

    Two texts are linked if their sets of `words`-word shingles have
    den x intersection >= num x union.  White space and the case of A-Z do not
    matter.  A text of fewer words is one shingle.  A text that is null or has
    no word has none and is alone.  Equal texts are linked; rows that repeat a
    key are told apart by their text.  An empty table gives an empty result.
    """
    placed = _placed(df, text, key, words, num, den, block_chars)
    lowest = placed.where("size > 0").groupBy("root").agg(F.min("id").alias("lowest"))
    return placed.join(lowest, "root", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def without_near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, num: int = 80,
                            den: int = 100, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of `df`, one of each group: that with the smallest key.

    Groups are those of `near_duplicate_groups`.  Of rows that are equal in key
    and text one stays.  Texts without a word are in no group and all stay.
    """
    placed = _placed(df, text, key, words, num, den, block_chars).where("size > 0")
    first = placed.groupBy("root").agg(F.min(F.struct("id", "node")).alias("first")).select(
        F.col("first.id").alias("__id"), F.col("first.node").alias("__first"))
    wordless = F.coalesce(~F.col(text).rlike(WORD), F.lit(True))
    rows = df.withColumn("__node", F.xxhash64(text))
    chosen = rows.where(~wordless).join(
        first, F.col(key).cast("long").eqNullSafe(F.col("__id")) & (F.col("__node") == F.col("__first")), "left_semi")
    return chosen.dropDuplicates([key, "__node"]).drop("__node").unionByName(df.where(wordless))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, words=4, num=85)
