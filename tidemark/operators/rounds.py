"""A join that waits for every side, gives a row, and forgets what it had.

A round ends at the first row by which every side has had a row since the last
round.  Where a round ends thus depends on where the one before ended, which a
window function cannot express.  But what a stretch of rows does to the join depends only
on the sides that had a row before it.  So each bucket of a key is followed once from
every such set of sides; those few outcomes are chained per key; and then each
bucket knows how it begins and can give its rows.  No task holds more than a bucket.

The rows are read several times, so they are stored first.  What is known of each bucket
is stored too: the planner then sees how small it is, and leaves the rows where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.scan import BUCKET, HELD_BUCKET_ROWS, Prefix, add_buckets, prefix_aggregate
from tidemark.session import staged

SIDE = "_side"
MOST_SIDES = 10  # a bucket has an outcome for each set of sides


def _next_ends(side: np.ndarray, sides: int) -> np.ndarray:
    """Row [s, i]: the first position from i on with side s, or the length if there is none."""
    n = len(side)
    following = np.full((sides, n + 1), n)
    for s in range(sides):
        at = np.where(side == s, np.arange(n), n)
        following[s, :n] = np.minimum.accumulate(at[::-1])[::-1]
    return following


def _follow(side: np.ndarray, sides: int, starts: range | list[int]) -> list[tuple[list[int], int]]:
    """For each set of sides seen before (as bits): the positions that end a round, and the sides seen since."""
    following = _next_ends(side, sides)
    whole, n = following.max(axis=0).tolist(), len(side)
    outcomes = []
    for seen in starts:
        ends = []
        end = max(int(following[s, 0]) for s in range(sides) if not seen >> s & 1)
        while end < n:
            ends.append(end)
            end = whole[end + 1]
        since = side[ends[-1] + 1:] if ends else side
        outcomes.append((ends, (0 if ends else seen) | sum(1 << int(s) for s in np.unique(since))))
    return outcomes


def join_rounds(df: DataFrame, keys: list[str], order: list[str], tag: str, sides: dict[str, str], value: str,
                bucket_rows: int = HELD_BUCKET_ROWS) -> DataFrame:
    """The rows that complete a round, with `round` (from 1 per key) and each side's latest `value`.

    `sides` maps output columns to values of `tag`.  Rows of other tags and rows without
    a value take no part.  `order` is a total order within a key and starts with a timestamp.
    """
    if not 1 <= len(sides) <= MOST_SIDES:
        raise ValueError(f"a join in rounds takes 1 to {MOST_SIDES} sides")
    number = F.coalesce(*[F.when(F.col(tag) == t, F.lit(i)) for i, t in enumerate(sides.values())])
    rows = staged(df.withColumn(SIDE, number).where(F.col(SIDE).isNotNull() & F.col(value).isNotNull()), "round-sides")
    latest = [Prefix(name, "last", F.when(F.col(SIDE) == i, F.col(value))) for i, name in enumerate(sides)]
    buckets = add_buckets(rows, keys, order[0], bucket_rows, True)
    rows = staged(prefix_aggregate(buckets, keys, order, latest, inclusive=True, store_carry=True), "rounds")
    starts = range(2 ** len(sides) - 1)

    def outcomes(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _follow(pdf.sort_values(order)[SIDE].to_numpy(), len(sides), starts)
        return pdf[[*keys, BUCKET]].head(1).assign(_ended=[[len(ends) for ends, _ in found]], _left=[[left for _, left in found]])

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, seen, ended, begin = pdf.sort_values(BUCKET), 0, 0, []
        for counts, left in zip(pdf["_ended"], pdf["_left"]):
            begin.append((seen, ended))
            seen, ended = int(left[seen]), ended + int(counts[seen])
        return pdf[[*keys, BUCKET]].assign(_seen=[s for s, _ in begin], _before=[n for _, n in begin])

    def complete(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, ignore_index=True)
        ends = _follow(pdf[SIDE].to_numpy(), len(sides), [int(pdf["_seen"].iloc[0])])[0][0]
        return pdf.iloc[ends].assign(round=pdf["_before"].iloc[0] + np.arange(1, len(ends) + 1)).drop(columns=["_seen", "_before"])

    bucket = T.StructType([rows.schema[c] for c in (*keys, BUCKET)])
    fields = lambda schema, names, kind: T.StructType([*schema.fields, *(T.StructField(n, kind) for n in names)])
    sides_only = rows.select(*dict.fromkeys([*keys, BUCKET, *order, SIDE]))
    per_bucket = sides_only.groupBy(*keys, BUCKET).applyInPandas(outcomes, fields(bucket, ["_ended", "_left"], T.ArrayType(T.LongType())))
    begins = staged(per_bucket.groupBy(*keys).applyInPandas(chain, fields(bucket, ["_seen", "_before"], T.LongType())), "round-begins")
    same = [rows[c].eqNullSafe(begins[c]) for c in (*keys, BUCKET)]
    begun = rows.join(begins, same).select(rows["*"], begins["_seen"], begins["_before"])
    return begun.groupBy(*keys, BUCKET).applyInPandas(complete, fields(rows.schema, ["round"], T.LongType())).drop(SIDE, BUCKET)
