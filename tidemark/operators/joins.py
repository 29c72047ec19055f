"""Keyed joins of several sides of one stream.

Sides are rows of one DataFrame told apart by a tag column (for example the
topic of a record).  Three emit modes:

* running: at each arrival, every side's latest (or first) value so far; a
  symmetric as-of join computed as a prefix "last non-null" per side;
* complete: as running, but only rows where every side has a value;
* final: one row per key at end of input with each side's first or last value;
* product: all combinations of the sides' rows per key (and window), with a
  null side when one side is empty.

`join_window` runs any of these modes within each window of the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_BUCKET_ROWS, Prefix, add_buckets, prefix_aggregate
from tidemark.operators.windows import WINDOW_COLS


def join_running(df: DataFrame, keys: list[str], order: list[str], tag: str, sides: dict[str, str],
                 value: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add one column per side: `value` of the latest row of that side up to this row.

    `sides` maps output column to tag value.
    """
    b = add_buckets(df, keys, order[0], bucket_rows)
    prefixes = [Prefix(name, "last", F.when(F.col(tag) == t, F.col(value))) for name, t in sides.items()]
    return prefix_aggregate(b, keys, order, prefixes, inclusive=True).drop("_bucket")


def join_complete(df: DataFrame, keys: list[str], order: list[str], tag: str, sides: dict[str, str],
                  value: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """`join_running`, keeping only the rows at which every side has had a value."""
    j = join_running(df, keys, order, tag, sides, value, bucket_rows)
    present = [F.col(name).isNotNull() for name in sides]
    cond = present[0]
    for c in present[1:]:
        cond = cond & c
    return j.where(cond)


def join_window(df: DataFrame, keys: list[str], order: list[str], tag: str, sides: dict[str, str],
                value: str, windower: Callable[[DataFrame], DataFrame], emit: str = "final",
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Join the sides within each window.

    `windower` assigns windows to the tagged union of all sides (for example
    `lambda d: sessions(d, ["symbol"], "ts", "5m")`), so a session spans rows
    of every side.  `emit` is 'final' (one row per key and window with each
    side's first and last value), 'running' or 'complete' (per row, the
    latest value of each side so far within the window).
    """
    w = windower(df)
    wkeys = [*keys, *WINDOW_COLS]
    if emit == "final":
        return join_final(w, wkeys, order, tag, sides, value)
    if emit == "running":
        return join_running(w, wkeys, order, tag, sides, value, bucket_rows)
    if emit == "complete":
        return join_complete(w, wkeys, order, tag, sides, value, bucket_rows)
    raise ValueError(f"unknown emit mode {emit!r}")


def join_final(df: DataFrame, keys: list[str], order: list[str], tag: str, sides: dict[str, str],
               value: str) -> DataFrame:
    """One row per key seen on any side: `<side>_first` and `<side>_last` by `order` for each side."""
    o = F.struct(*[F.col(c) for c in order])
    exprs: list[Column] = []
    for name, t in sides.items():
        on_side = F.when(F.col(tag) == t, o)
        exprs.append(F.min_by(F.col(value), on_side).alias(f"{name}_first"))
        exprs.append(F.max_by(F.col(value), on_side).alias(f"{name}_last"))
    return df.where(F.col(tag).isin(*sides.values())).groupBy(*keys).agg(*exprs)


def join_product(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """All pairs of left and right rows per key; a key with one side empty keeps
    that side's rows with nulls for the other."""
    lf, rt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys]
    j = lf.join(rt, cond, "full")
    return j.select(*[F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys],
                    *[F.col(f"_l.{c}") for c in left.columns if c not in keys],
                    *[F.col(f"_r.{c}") for c in right.columns if c not in keys])
