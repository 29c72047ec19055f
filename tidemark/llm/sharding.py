"""Shards of near-equal size that keep equal texts together.

Longest-processing-time scheduling: groups, largest first, each go to the
shard with the least load, found with a heap.  Two things make this work for
any number of groups.  Groups above 1/`cells` of all bytes (at most `cells` of
them) are scheduled one by one; the others are first gathered by hash into
`cells` bundles.  So the schedule never has over 2 x `cells` entries, and the
shards differ by about one bundle.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

CELLS = 8192
SLOT_BLOCK = 10_000


def schedule(items: list[tuple], shards: int) -> list[tuple]:
    """[(size, key...)] -> [(shard, key...)]: largest first, to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for size, *key in sorted(items, key=lambda x: (-x[0], *x[1:])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((shard, *key))
    return placed


def balanced_shards(df: DataFrame, group: Column, size: Column, order: list[str],
                    shards: int = 8, cells: int = CELLS) -> DataFrame:
    """Add `shard` (int, from 0) and `slot` (long, gapless from 0 within the shard).

    group: rows with an equal value share a shard; nulls are one group.
    size:  what the shards balance; null counts as 0.
    order: columns that tell rows apart; they fix the slots, so that reruns agree.

    A group larger than a fair share fills its shard alone, as it may not be
    split.  An empty table gives an empty result.  Columns of `df` keep their
    names; `shard` and `slot` replace columns so named.
    """
    rows = df.drop("shard", "slot").withColumns(
        {"__group": F.xxhash64(group), "__size": F.coalesce(size.cast("long"), F.lit(0))})
    total, count = rows.agg(F.sum("__size"), F.count("*")).first()
    heavy = F.col("__bytes") > (total or 0) / cells
    items = (rows.groupBy("__group").agg(F.sum("__size").alias("__bytes"))
             .groupBy(heavy.alias("heavy"),
                      F.when(heavy, F.col("__group")).otherwise(F.pmod("__group", F.lit(cells))).alias("key"))
             .agg(F.sum("__bytes").alias("bytes")))
    plan = schedule([(r.bytes, r.heavy, r.key) for r in items.toLocalIterator()], shards)
    spark = df.sparkSession
    alone = spark.createDataFrame([(k, s) for s, h, k in plan if h], "__group long, __alone int")
    bundled = spark.createDataFrame([(k, s) for s, h, k in plan if not h], "__cell long, __bundled int")
    # Both have at most `cells` rows, whatever the input.
    placed = (rows.join(F.broadcast(alone), "__group", "left")
              .withColumn("__cell", F.pmod("__group", F.lit(cells)))
              .join(F.broadcast(bundled), "__cell", "left")
              .withColumn("shard", F.coalesce("__alone", "__bundled"))
              .drop("__cell", "__alone", "__bundled"))
    return _with_slots(placed, [*order, "__group"], count).drop("__group", "__size")


def _with_slots(placed: DataFrame, order: list[str], count: int) -> DataFrame:
    """Number the rows of each shard in blocks, so that no task sorts a whole shard."""
    blocks = max(1, -(-count // SLOT_BLOCK))
    placed = placed.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    starts = (placed.groupBy("shard", "__block").count()
              .select(F.col("shard").alias("__s"), F.col("__block").alias("__b"), (F.sum("count").over(
                  Window.partitionBy("shard").orderBy("__block")) - F.col("count")).alias("__start")))
    within = F.row_number().over(Window.partitionBy("shard", "__block").orderBy(*order))
    return (placed.withColumn("__row", within)
            .join(starts, (F.col("shard") == F.col("__s")) & (F.col("__block") == F.col("__b")))
            .withColumn("slot", F.col("__start") + F.col("__row") - 1)
            .drop("__s", "__b", "__start", "__row", "__block"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together.

    A text's size is its UTF-8 bytes plus 1; a null text has no bytes and is
    kept with the empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        text.alias("text"))
    return balanced_shards(docs, F.col("text"), F.col("size"), ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
