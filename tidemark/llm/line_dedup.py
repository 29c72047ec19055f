"""Dropping lines that many documents share.

Lines are compared by key: without white space at the ends, A-Z in lower case.
The number of documents per distinct key goes into an index of minimal perfect
hashes, cut into shards of bounded size.  Documents are not joined with lines:
each block of documents sends its distinct keys (8 bytes each) to the shards,
which look them up in their arrays and answer with the common ones.  A line
that stands in every document is asked for once a block, so it stays cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.perfect_hash import COUNT_CAP, CountIndex
from tidemark.session import staged
from tidemark.sources.tables import read_table

SHARD_KEYS = 250_000
BLOCK_CHARS = 4_000_000
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

INDEX = "shard long, sizes array<long>, levels array<binary>, fingerprints binary, counts binary"


def line_keys(text: Column, min_chars: int) -> Column:
    """A 64-bit key per line of a text; 0 for lines whose key is too short to count."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "\n", -1)

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACE))
        return F.when(F.length(bare) >= min_chars, F.xxhash64(bare)).otherwise(F.lit(0).cast("long"))

    return F.transform(lines, key)


def _built(group: tuple, table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy().view(np.uint64)
    parts = CountIndex.build(keys, table["docs"].to_numpy()).to_parts()
    return pa.table({"shard": [group[0]]} | {k: [v] for k, v in parts.items()}, schema=pa.schema(
        [("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("levels", pa.list_(pa.binary())),
         ("fingerprints", pa.binary()), ("counts", pa.binary())]))


def common_lines(lines: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """(block, keys) per document -> (block, key) of each block's lines that `min_docs` documents share."""
    shard = F.pmod(F.shiftright("key", 20), F.lit(shards)).alias("shard")
    counts = lines.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("docs"))
    index = counts.select("key", "docs", shard).groupBy("shard").applyInArrow(_built, INDEX)
    asked = lines.select("block", F.explode("keys").alias("key")).distinct().select("block", "key", shard)

    def answered(index: pa.Table, asked: pa.Table) -> pa.Table:
        if asked.num_rows:
            found = CountIndex.from_parts(index.to_pylist()[0]).lookup(asked["key"].to_numpy().view(np.uint64))
            asked = asked.filter(pa.array(found >= min_docs))
        return asked.select(["block", "key"])

    return index.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(answered, "block long, key long")


def drop_common_lines(df: DataFrame, text: str = "text", key: str = "doc_id", min_docs: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """Remove every line whose key is found in at least `min_docs` documents.

    The remaining lines keep their order and are joined by a newline.  Adds
    `n_lines` (before) and `n_dropped`, which replace columns so named.  A null
    text counts as one empty line and stays null.  Empty lines are never
    dropped.  A document counts once for a line, however often it repeats it;
    repeated rows are documents of their own.  `key` spreads the rows over
    blocks and need not be unique.  An empty table gives an empty result.
    """
    if not 1 <= min_docs <= COUNT_CAP:
        raise ValueError(f"min_docs must be from 1 to {COUNT_CAP}")
    df = df.drop("n_lines", "n_dropped")
    keyed = df.withColumns({"__keys": line_keys(F.col(text), min_chars), "__spread": F.xxhash64(key, text)})
    lines = staged(keyed.select(
        "__spread", F.array_remove(F.array_distinct("__keys"), F.lit(0).cast("long")).alias("keys"),
        F.coalesce(F.length(text), F.lit(0)).alias("chars")), "line-keys")
    n_keys, chars = lines.agg(F.sum(F.size("keys")), F.sum("chars")).first()
    blocks = max(1, -(-(chars or 0) // BLOCK_CHARS))
    block = lambda to: F.pmod("__spread", F.lit(blocks)).alias(to)
    common = common_lines(lines.select(block("block"), "keys"), min_docs, max(1, -(-(n_keys or 0) // SHARD_KEYS)))

    def cleaned(docs: pa.Table, common: pa.Table) -> pa.Table:
        keys = docs["__keys"].combine_chunks()
        flat = keys.flatten().to_numpy(zero_copy_only=False)
        drop = np.isin(flat, common["key"].to_numpy())
        ends = np.cumsum(pc.list_value_length(keys).to_numpy(zero_copy_only=False), dtype=np.int64)
        dropped = np.diff(np.concatenate([[0], np.cumsum(drop)])[np.concatenate([[0], ends]).astype(np.int64)])
        texts = docs[text].to_pylist()
        for i in np.flatnonzero(dropped):
            gone = drop[ends[i] - len(keys[i]):ends[i]]
            texts[i] = "\n".join(x for x, out in zip(texts[i].split("\n"), gone) if not out)
        docs = docs.set_column(docs.schema.get_field_index(text), text, pa.array(texts, pa.string()))
        n_lines = pc.list_value_length(docs["__keys"]).cast(pa.int64())
        return (docs.append_column("n_lines", n_lines).append_column("n_dropped", pa.array(dropped, pa.int64()))
                .drop_columns(["__keys", "__block"]))

    schema = T.StructType(df.schema.fields + [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return (keyed.withColumn("__block", block("__block")).drop("__spread").groupBy("__block")
            .cogroup(common.groupBy("block")).applyInArrow(cleaned, schema))


def documents_without_common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share, as a digest of the kept text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
