"""Ordered scans per key that do not put a whole key into one task.

Order-dependent operators (watermarks, running joins, batch numbering, EMA)
need, for every row, an aggregate over all earlier rows of its key.  A plain
`Window.partitionBy(key)` sends every row of a key to one task, which fails
when one symbol holds a third of all trades.

Instead each key's rows are cut into buckets of a bounded number of rows along
a time column that is monotone in the scan order (`add_buckets`).  A prefix
aggregate is then the combination of

* a local window over `(key, bucket)`, whose partitions are bounded, and
* a carry: the same aggregate over all earlier buckets of the key, computed
  from one summary row per bucket (a small table, joined back).

Supported aggregates are associative: max, min, sum, count and last non-null.
The next non-null value after a row is found in the same pass, with a carry
from the later buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import staged

BUCKET = "_bucket"

# Default number of rows one bucket aims at; a task sorts at most a few such
# buckets.  Tests pass a small value to exercise many buckets.
DEFAULT_BUCKET_ROWS = 1_000_000

# The same for buckets that a Python function gets whole: all their columns lie in its
# memory, several times over while it sorts them.
HELD_BUCKET_ROWS = 100_000


def add_buckets(df: DataFrame, keys: list[str], time_col: str, target_rows: int = DEFAULT_BUCKET_ROWS,
                store_starts: bool = False) -> DataFrame:
    """Add `_bucket`: a per-key stretch of `time_col` holding about `target_rows` rows.

    Rows are counted per key and second, and a new bucket begins where the
    running count passes a multiple of `target_rows`.  So bursts, gaps and
    far-off times do not overfill a bucket: it exceeds the target by less than
    the rows of its last second.  A second is never cut, so buckets are
    monotone in any order that starts with `time_col`.

    Rows find their bucket in a list of the bucket starts of their key and
    hour; most lists have one entry.  With `store_starts` these lists are written
    at once.  The planner then knows their size: while they are few, `df` is not
    shuffled to meet them, and plans that read the result several times count
    the rows only once.
    """
    second = F.floor(F.unix_micros(F.col(time_col)) / 1_000_000)
    hour = F.floor(second / 3600)
    earlier = Window.partitionBy(*keys).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*keys, second.alias("_s"), hour.alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    starts = (
        counts.withColumn("_b", F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / target_rows))
        .groupBy(*keys, "_h", "_b").agg(F.min("_s").alias("_s"))
        .groupBy(*keys, "_h").agg(F.array_sort(F.collect_list(F.struct("_s", "_b"))).alias("_starts"))
    )
    if store_starts:
        starts = staged(starts, "bucket-starts")
    timed = df.withColumns({"_sec": second, "_hour": hour})
    cond = [timed[k].eqNullSafe(starts[k]) for k in keys] + [timed["_hour"].eqNullSafe(starts["_h"])]
    begun = F.filter(starts["_starts"], lambda x: x["_s"] <= timed["_sec"])
    bucket = F.when(F.size(starts["_starts"]) == 1, starts["_starts"][0]["_b"]).otherwise(F.element_at(begun, -1)["_b"])
    return timed.join(starts, cond).select(*[timed[c] for c in df.columns], bucket.cast("long").alias(BUCKET))


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate: `kind` of `col` over earlier rows, named `name`.

    kind is one of 'max', 'min', 'sum', 'count' (non-null values) or 'last'
    (the last non-null value in scan order).  'next' looks the other way: the
    first non-null value after the row, which never counts itself.
    """

    name: str
    kind: str
    col: Column


def _next_value(name: str, keys: list[str], order: list[str]) -> Column:
    return F.expr(f"lead(`{name}`) ignore nulls").over(Window.partitionBy(*keys).orderBy(*order))


def _local(p: Prefix, w) -> Column:
    if p.kind == "max":
        return F.max(p.col).over(w)
    if p.kind == "min":
        return F.min(p.col).over(w)
    if p.kind == "sum":
        return F.sum(p.col).over(w)
    if p.kind == "count":
        return F.count(p.col).over(w)
    if p.kind == "last":
        return F.last(p.col, ignorenulls=True).over(w)
    raise ValueError(p.kind)


def _summary(p: Prefix, order: list[str]) -> Column:
    if p.kind == "max":
        return F.max(p.col)
    if p.kind == "min":
        return F.min(p.col)
    if p.kind == "sum":
        return F.sum(p.col)
    if p.kind == "count":
        return F.count(p.col)
    if p.kind == "last":
        return F.max_by(p.col, F.when(p.col.isNotNull(), F.struct(*[F.col(c) for c in order])))
    if p.kind == "next":
        return F.min_by(p.col, F.when(p.col.isNotNull(), F.struct(*[F.col(c) for c in order])))
    raise ValueError(p.kind)


def _carry(p: Prefix, w) -> Column:
    c = F.col(p.name)
    if p.kind == "max":
        return F.max(c).over(w)
    if p.kind == "min":
        return F.min(c).over(w)
    if p.kind in ("sum", "count"):
        return F.sum(c).over(w)
    if p.kind == "last":
        return F.last(c, ignorenulls=True).over(w)
    raise ValueError(p.kind)


def _combine(p: Prefix, carry: Column, local: Column) -> Column:
    if p.kind == "max":
        return F.greatest(carry, local)
    if p.kind == "min":
        return F.least(carry, local)
    if p.kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if p.kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if p.kind in ("last", "next"):
        return F.coalesce(local, carry)
    raise ValueError(p.kind)


def prefix_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    prefixes: list[Prefix],
    inclusive: bool = False,
    bucket: str = BUCKET,
    store_carry: bool = False,
) -> DataFrame:
    """Add one column per `Prefix`: its aggregate over the earlier rows of the key.

    `df` must carry `bucket` (see `add_buckets`), monotone in `order`, which
    must be a total order within a key.  With `inclusive` the current row
    counts too.  With `store_carry` the carries, one row a bucket, are written
    at once, so that the planner knows their size: while they are few, the rows
    are not shuffled again to meet them.
    """
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local_names = {p.name: f"_loc_{p.name}" for p in prefixes}
    local = df.withColumns({local_names[p.name]: p.col for p in prefixes if p.kind == "next"}).withColumns({
        n: _next_value(n, [*keys, bucket], order) if p.kind == "next" else _local(p, local_w)
        for p in prefixes for n in [local_names[p.name]]})

    summary = df.groupBy(*keys, bucket).agg(*[_summary(p, order).alias(p.name) for p in prefixes])
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, bucket, *[(_next_value(p.name, keys, [bucket]) if p.kind == "next" else _carry(p, carry_w)).alias(f"_car_{p.name}")
                         for p in prefixes]
    )
    if store_carry:
        carry = staged(carry, "bucket-carries")
    cond = [local[k].eqNullSafe(carry[k]) for k in keys] + [local[bucket] == carry[bucket]]
    joined = local.join(carry, cond, "left")
    out_cols = [local[c] for c in df.columns] + [
        _combine(p, carry[f"_car_{p.name}"], local[local_names[p.name]]).alias(p.name) for p in prefixes
    ]
    return joined.select(*out_cols)


def prefix_aggregate_single(
    df: DataFrame, keys: list[str], order: list[str], prefixes: list[Prefix], inclusive: bool = False
) -> DataFrame:
    """The same result with one window per key: the plain form, used as a check."""
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return df.withColumns({p.name: p.col for p in prefixes if p.kind == "next"}).withColumns({
        p.name: _next_value(p.name, keys, order) if p.kind == "next" else _local(p, w) for p in prefixes})
