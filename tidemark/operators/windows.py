"""Window assignment and per-window folds over event time.

Three windowers give every row the windows it falls in, as the columns
`window_id`, `window_start` and `window_end`:

* `tumbling`: windows of `length` laid end to end from `align_to`;
  `window_id = floor((ts - align_to) / length)`.
* `sliding`: windows of `length` starting every `offset` from `align_to`.
  A row belongs to ids `floor((d - length) / offset) + 1` through
  `floor(d / offset)`, where `d = ts - align_to`.  With `offset > length`
  the windows leave gaps, and rows in a gap belong to no window.
* `sessions`: per key, rows at most `gap` apart share a session.  A session's
  id is its start in microseconds; `window_end` is its last row's time.

Rows without a timestamp belong to no window.  Arithmetic is in integer
microseconds on the UTC epoch, so instants before `align_to` floor downwards.

`fold_window` and `collect_window` then aggregate per key and window; the
window columns are the window's metadata.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timewin import to_micros
from tidemark.operators.scan import DEFAULT_BUCKET_ROWS, Prefix, add_buckets, prefix_aggregate

WINDOW_COLS = ["window_id", "window_start", "window_end"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _align_micros(align_to) -> int:
    if align_to is None:
        return 0
    if align_to.tzinfo is None:
        raise ValueError("align_to must carry a time zone")
    return to_micros(align_to - EPOCH)


def _floordiv(x: Column, n: int) -> Column:
    """floor(x / n) for a long x and a positive n, exact (the numerator is a multiple of n)."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def sliding(df: DataFrame, ts: str, length, offset=None, align_to: datetime | None = None) -> DataFrame:
    """One row per (row, window holding `ts`), with the window columns added.

    When `offset >= length` a row is in at most one window, so no row is
    copied; otherwise each row is copied to its `ceil(length / offset)`
    windows at most.
    """
    size = to_micros(length)
    step = to_micros(offset) if offset is not None else size
    if size <= 0 or step <= 0:
        raise ValueError("length and offset must be positive")
    origin = _align_micros(align_to)
    d = F.unix_micros(F.col(ts)) - F.lit(origin)
    if step >= size:
        wid = _floordiv(d, step)
        out = df.withColumn("window_id", wid).where(d - F.col("window_id") * F.lit(step) < F.lit(size))
    else:
        lo = _floordiv(d - F.lit(size), step) + F.lit(1)
        hi = _floordiv(d, step)
        out = df.withColumn("window_id", F.explode(F.sequence(lo, hi)))
    start = F.timestamp_micros(F.lit(origin) + F.col("window_id") * F.lit(step))
    return out.withColumns({
        "window_start": start,
        "window_end": F.timestamp_micros(F.lit(origin) + F.col("window_id") * F.lit(step) + F.lit(size)),
    })


def tumbling(df: DataFrame, ts: str, length, align_to: datetime | None = None) -> DataFrame:
    """Each row with the one window of `length` (aligned to `align_to`) that holds it."""
    return sliding(df, ts, length, length, align_to)


def sessions(df: DataFrame, keys: list[str], ts: str, gap, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each row with its key's session: rows whose times are at most `gap` apart chain into one.

    Rows are first reduced to one per key and `gap`-wide grain of the epoch
    (first and last time).  Two rows of one grain are less than `gap` apart,
    so sessions only split between grains, and the split runs on the grains:
    a prefix max of the previous grain's last time and a prefix max of the
    session start, both as split scans, so a busy key is not sorted in one
    task.  The grain-to-session table then joins back to the rows on
    (key, grain).
    """
    size = to_micros(gap)
    if size <= 0:
        raise ValueError("gap must be positive")
    rows = df.where(F.col(ts).isNotNull()).withColumn("_grain", gap_grain(F.col(ts), gap))
    g = rows.groupBy(*keys, "_grain").agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    g = session_starts(g, keys, gap, bucket_rows)
    # The session table and the rows derive from one plan, so the right side of
    # each join carries renamed keys.
    rk = {k: f"_key{i}" for i, k in enumerate(keys)}
    ends = g.groupBy(*keys, "window_start").agg(F.max("_hi").alias("window_end")).select(
        *[F.col(k).alias(rk[k]) for k in keys], F.col("window_start").alias("_start"), "window_end")
    cond = [g[k].eqNullSafe(ends[rk[k]]) for k in keys] + [g["window_start"] == ends["_start"]]
    grains = g.join(ends, cond).select(
        *[g[k].alias(rk[k]) for k in keys], g["_grain"].alias("_g"), g["window_start"], ends["window_end"])
    cond = [rows[k].eqNullSafe(grains[rk[k]]) for k in keys] + [rows["_grain"] == grains["_g"]]
    out = rows.join(grains, cond).select(
        rows["*"], F.unix_micros(grains["window_start"]).alias("window_id"),
        grains["window_start"], grains["window_end"])
    return out.drop("_grain")


def gap_grain(ts: Column, gap) -> Column:
    """The `gap`-wide epoch grain of `ts`; two instants of one grain are less than `gap` apart."""
    return _floordiv(F.unix_micros(ts), to_micros(gap))


def session_starts(grains: DataFrame, keys: list[str], gap, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add `window_start`, the start of the session, to per-key grain rows.

    `grains` has one row per key and `_grain` (see `gap_grain`) with the first
    and last time `_lo` and `_hi`, and may carry partial aggregates.  A grain
    opens a session when the previous grain's last time is more than `gap`
    before its first; the start is a running max of those openings.  Both
    are split scans over the grains.
    """
    size = to_micros(gap)
    g = add_buckets(grains, keys, "_lo", bucket_rows)
    g = prefix_aggregate(g, keys, ["_grain"], [Prefix("_prev_hi", "max", F.col("_hi"))])
    opens = F.col("_prev_hi").isNull() | (
        F.unix_micros(F.col("_lo")) - F.unix_micros(F.col("_prev_hi")) > F.lit(size))
    g = g.withColumn("_open", F.when(opens, F.col("_lo")))
    g = prefix_aggregate(g, keys, ["_grain"], [Prefix("window_start", "max", F.col("_open"))], inclusive=True)
    return g.drop("_bucket", "_prev_hi", "_open")


def fold_window(windowed: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """One row per key and window: the window columns and `aggs`.

    The aggregates are Spark aggregate expressions, folded map-side first, so
    a window of a busy key is combined from partial results.
    """
    return windowed.groupBy(*keys, *WINDOW_COLS).agg(*aggs)


def collect_window(windowed: DataFrame, keys: list[str], value: str, into: str = "list",
                   order: str | None = None, map_key: str | None = None) -> DataFrame:
    """A window's values as a list (in `order`), a set, or a map keyed by `map_key`.

    For a map the last value by `order` wins for a repeated map key.  The
    collection of one window is held by one task, so windows must be of a
    bounded size (tumbling or sliding windows of a fixed length).
    """
    group = [*keys, *WINDOW_COLS]
    if into == "list":
        if order is None:
            raise ValueError("a list needs an order column")
        items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), F.col(value).alias("_v"))))
        return windowed.groupBy(*group).agg(F.transform(items, lambda s: s["_v"]).alias(value))
    if into == "set":
        return windowed.groupBy(*group).agg(F.array_sort(F.collect_set(value)).alias(value))
    if into == "dict":
        if order is None or map_key is None:
            raise ValueError("a map needs an order column and a key column")
        last = windowed.where(F.col(map_key).isNotNull()).groupBy(*group, map_key).agg(
            F.max_by(F.col(value), F.col(order)).alias("_v"))
        return last.groupBy(*group).agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(map_key), F.col("_v"))))).alias(value))
    raise ValueError(f"unknown collection {into!r}")
