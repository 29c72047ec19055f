"""Mixing sources to target weights with thresholds on a hash.

Every row has a fixed hash.  A source takes all rows whose hash lies below its
threshold, so the mix is a plain filter, reruns agree, and a smaller budget
takes a subset of a larger one.  The threshold comes from a histogram: sizes
summed by source and hash bucket.  Only the bucket that holds the threshold is
cut finer, twice; within the last cell, 1/16,777,216 of the source, single
hashes are added up.  No row is sorted or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import word_count
from tidemark.session import staged
from tidemark.sources.tables import read_table

BITS = 12  # a histogram has 2 ** BITS buckets
HASH_BITS = 60


def _hash(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("mix")), 64 - HASH_BITS)


def targets(per_source: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add `target` to (source, source_size).

    The sources, by code point and null last, weigh `weights` in turn and
    share `share` times all sizes.  No target exceeds `most` times its
    source's size; what is over is shared again by weight.  That is the level
    at which weight x level, capped, uses up the budget: sources are capped in
    order of cap / weight, and the first that stays below its cap sets the level.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_ratio = Window.orderBy("__ratio", F.col("source").asc_nulls_last())
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (per_source
            .withColumn("__w", F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1).cast("double"))
            .withColumn("__cap", F.col("source_size") * float(most))
            .withColumn("__ratio", F.col("__cap") / F.col("__w"))
            .withColumn("__level", (F.sum("source_size").over(everything) * float(share)
                                    - F.sum("__cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) + F.col("__cap"))
                        / F.sum("__w").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("__common", F.max(F.when(F.col("__level") < F.col("__ratio"), F.col("__level"))).over(everything))
            .withColumn("target", F.when(F.col("__level") < F.col("__ratio"), F.col("__w") * F.col("__common"))
                        .otherwise(F.col("__cap")))
            .select("source", "source_size", "target"))


def _finer(sizes: DataFrame, plan: DataFrame, cell: Column) -> DataFrame:
    """Narrow each source's boundary: the cell in which the running sum passes `rest`.

    A plan row has `low` (hashes below it are taken) and `rest` (size still to take).
    """
    upto = Window.partitionBy("source").orderBy("__cell")
    sums = (sizes.groupBy("source", cell.alias("__cell")).agg(F.sum("size").alias("__s"))
            .withColumn("__before", F.sum("__s").over(upto) - F.col("__s"))
            .withColumnRenamed("source", "__source"))
    found = ((F.col("source").eqNullSafe(F.col("__source"))) & (F.col("__before") <= F.col("rest"))
             & (F.col("rest") < F.col("__before") + F.col("__s")))
    return (plan.join(sums, found, "left")
            .withColumn("rest", F.col("rest") - F.coalesce("__before", F.lit(0)))
            .withColumn("low", F.coalesce("__cell", "low"))
            .drop("__source", "__cell", "__s", "__before"))


def _within(sizes: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """The rows of each source that lie in its boundary cell of 2 ** shift hashes."""
    low = plan.select(F.col("source").alias("__source"), F.col("low").alias("__low"))
    inside = (F.col("source").eqNullSafe(F.col("__source"))
              & (F.shiftright("hash", shift) == F.shiftright("__low", shift)))
    return sizes.join(low, inside).drop("__source", "__low")


def mix_plan(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """(source, size, hash) -> a row per source: source_size, target, `whole`, `below`.

    A row of the source is taken `whole` times, and once more if its hash is
    smaller than `below`.  The last document is taken if that comes nearer the
    target than leaving it.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)).cast("int")
    plan = (targets(per_source, weights, share, most).withColumn("whole", whole)
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("low", F.lit(0).cast("long")))
    first, second = HASH_BITS - BITS, HASH_BITS - 2 * BITS
    cell = lambda shift: F.shiftleft(F.shiftright("hash", shift), shift)
    plan = _finer(sizes, plan, cell(first))
    plan = _finer(_within(sizes, plan, first), plan, cell(second))
    upto = Window.partitionBy("source").orderBy("hash")
    last = (_within(sizes, plan, second).groupBy("source", "hash").agg(F.sum("size").alias("__s"))
            .withColumn("__middle", F.sum("__s").over(upto) - F.col("__s") / 2)
            .select(F.col("source").alias("__source"), "hash", "__middle"))
    near = F.col("source").eqNullSafe(F.col("__source")) & (F.col("__middle") <= F.col("rest"))
    return (plan.join(last, near, "left").groupBy("source", "source_size", "target", "whole")
            .agg(F.coalesce(F.max("hash") + 1, F.max("low")).alias("below")))


def mix(df: DataFrame, key: str, source: str, size: Column, **shares) -> DataFrame:
    """Add `copies` (int), how often the mix takes a row, and its source's size and target.

    Rows with an equal key and source are taken alike, but those of size 0 once at most.  A null source is a
    source of its own.  A source without any size keeps its rows once.  An
    empty table gives an empty result.  `copies`, `source_size` and `target`
    replace columns so named.
    """
    sizes = staged(df.select(F.col(source).alias("source"), size.cast("long").alias("size"),
                             _hash(F.col(key)).alias("hash")), "mix")
    plan = staged(mix_plan(sizes, **shares).withColumnRenamed("source", "__source"), "mix-plan")  # a row per source
    copies = F.col("whole") + (F.col("__hash") < F.col("below")).cast("int")
    copies = F.when((copies > 1) & (size == 0), 1).otherwise(copies)
    return (df.drop("copies", "source_size", "target").withColumn("__hash", _hash(F.col(key)))
            .join(plan, F.col(source).eqNullSafe(F.col("__source")))
            .withColumn("copies", copies).drop("__source", "__hash", "whole", "below"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from each document.

    Sources weigh 3, 1, 2 in turn and share one and a half times all words; no
    source is repeated more than twice.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = staged(docs, "mix-sizes")
    return mix(docs, "doc_id", "source", F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
