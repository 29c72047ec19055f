"""Best-fit packing of documents into training sequences of several permitted lengths.

Within a group of items, longest first, each item goes into the open bin whose
free room it fills best.  If none has room, a bin is opened in the permitted
length with the least cost per token that it can still hold, given the items
left.  In the end every bin shrinks to the shortest permitted length that
holds its contents.

Items are dealt to groups of about `GROUP` by a hash, so groups run side by
side and their number grows with the input; a group wastes at most a few
partly filled bins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import word_count
from tidemark.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096)
GROUP = 20_000
SEQUENCE_COST = 16  # what a sequence costs besides its tokens, in tokens


def token_cost(length: int) -> float:
    return length + SEQUENCE_COST


def best_fit(items: np.ndarray, lengths: tuple[int, ...] = LENGTHS,
             cost: Callable[[int], float] = token_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the length of each bin.

    `items` are positive, descend, and fit the longest bin.
    """
    bins, offsets = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    used: list[int] = []
    opened: list[int] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a bin has room r
    left = int(items.sum())
    for i, size in enumerate(items.tolist()):
        left -= size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room = min((n for n in lengths if n >= size),
                       key=lambda n: (cost(n) / (size + min(n - size, left)), -n))
            at = len(used)
            used.append(0)
            opened.append(room)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    permitted = np.array(sorted(lengths), np.int64)
    return bins, offsets, permitted[np.searchsorted(permitted, np.array(used, np.int64))]


def pack(df: DataFrame, size: Column, key: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Cut rows into pieces and pack the pieces; a result row per piece.

    Adds `start` and `length` (the piece, in the units of `size`), `bin_id`,
    `bin_length` and `bin_offset`; they replace columns so named.  A row longer
    than the longest bin becomes several pieces.  A row of size 0 or null has
    one piece of length 0 in no bin (nulls).  Rows with an equal `key` are
    packed like any others.  An empty table gives an empty result.
    """
    longest = max(lengths)
    total = F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0))
    pieces = (df.drop("start", "length", "bin_id", "bin_length", "bin_offset").withColumn("__size", total)
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("__size") - 1, F.lit(0)),
                                                        F.lit(longest).cast("long"))))
              .withColumn("length", F.least(F.col("__size") - F.col("start"), F.lit(longest).cast("long"))).drop("__size"))
    groups = max(1, -(-pieces.count() // GROUP))
    added = T.StructType([T.StructField(n, T.LongType()) for n in ("bin_id", "bin_length", "bin_offset")])

    def packed(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), (key, "ascending"), ("start", "ascending")])
        items = table["length"].to_numpy()
        full = int((items > 0).sum())
        bins, offsets, sizes = best_fit(items[:full], lengths)
        none = pa.nulls(len(items) - full, pa.int64())
        first = group[0].as_py() << 32
        table = table.drop_columns(["__group"])
        for name, values in (("bin_id", bins + first), ("bin_length", sizes[bins]), ("bin_offset", offsets)):
            table = table.append_column(name, pa.chunked_array([pa.array(values, pa.int64()), none]))
        return table

    schema = T.StructType(pieces.schema.fields + added.fields)
    return (pieces.withColumn("__group", F.pmod(F.xxhash64(key, "start"), F.lit(groups)))
            .groupBy("__group").applyInArrow(packed, schema))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4,096 words."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", word_count(F.col("text")).alias("size"))
    return pack(docs, F.col("size"), "doc_id").drop("size")
