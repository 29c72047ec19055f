"""OHLCV candles and per-key event-time watermarks.

Semantics:

* Candles group trades by key and epoch-grid window `[start, start + size)`.
  Open and close are the prices of the trades with the smallest and largest
  event time; on equal times the earlier arrival wins, for both.
* A key's watermark is the largest event time among its earlier on-time rows
  minus the delay; a row below it is late, a key's first row never is.  With
  a delay of zero or more a late row cannot raise that maximum, so the
  watermark equals the running maximum over *all* earlier rows.  That makes it
  an associative prefix aggregate, computed with `tidemark.operators.scan`
  so no key is scanned in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timewin import interval_label, plus, to_micros, window_close, window_start
from tidemark.operators.scan import DEFAULT_BUCKET_ROWS, Prefix, add_buckets, prefix_aggregate

CANDLE_COLUMNS = [
    "symbol", "interval", "open_time", "close_time", "open", "high", "low", "close", "volume", "trade_count",
]


def _neg_order(order: list[str]) -> list[Column]:
    """The arrival order reversed, for picking the earliest arrival with `max_by`."""
    out = []
    for c in order:
        col = F.col(c)
        if c in ("arrival", "timestamp"):
            out.append(-F.unix_micros(col))
        elif c in ("offset", "partition", "seq"):
            out.append(-col)
    return out


def ohlcv_exprs(order: list[str], price: str = "price", qty: str = "quantity", ts: str = "ts") -> list[Column]:
    """Aggregate expressions for open, high, low, close, volume and trade_count.

    Open is the price at the smallest (ts, arrival order); close at the largest
    ts with the earliest arrival among equals.
    """
    first_key = F.struct(F.col(ts), *[F.col(c) for c in order])
    last_key = F.struct(F.col(ts), *_neg_order(order))
    return [
        F.min_by(F.col(price), first_key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(F.col(price), last_key).alias("close"),
        F.sum(qty).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def fold_order_exprs(order: list[str], price: str = "price", qty: str = "quantity") -> list[Column]:
    """Open and close as the first and last arrivals, whatever their event time."""
    key = F.struct(*[F.col(c) for c in order])
    return [
        F.min_by(F.col(price), key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(F.col(price), key).alias("close"),
        F.sum(qty).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def candles(trades: DataFrame, size, order: list[str], key: str = "symbol", ts: str = "ts",
            fold_order: bool = False) -> DataFrame:
    """Candles of `size` per key; empty windows give no row."""
    start = window_start(F.col(ts), size).alias("open_time")
    exprs = fold_order_exprs(order) if fold_order else ohlcv_exprs(order, ts=ts)
    agg = trades.groupBy(F.col(key).alias("symbol"), start).agg(*exprs)
    return agg.select(
        "symbol",
        F.lit(interval_label(size)).alias("interval"),
        "open_time",
        window_close(F.col("open_time"), size).alias("close_time"),
        "open", "high", "low", "close", "volume", "trade_count",
    )


def merge_candles(c: DataFrame, size) -> DataFrame:
    """Roll candles up into windows of `size`, a multiple of their own size.

    Open of the earliest candle, close of the latest, extremes, summed volume and count.
    """
    start = window_start(F.col("open_time"), size).alias("open_time")
    agg = c.groupBy("symbol", start).agg(
        F.min_by("open", F.col("open_time")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.col("open_time")).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
    )
    return agg.select(
        "symbol", F.lit(interval_label(size)).alias("interval"), "open_time",
        window_close(F.col("open_time"), size).alias("close_time"),
        "open", "high", "low", "close", "volume", "trade_count",
    )


def multi_interval(c1: DataFrame, sizes: list) -> DataFrame:
    """Candles at several sizes from the candles of the smallest, which divides the rest."""
    base = to_micros(sizes[0])
    out = c1
    for s in sizes[1:]:
        if to_micros(s) % base:
            raise ValueError(f"{s} is not a multiple of {sizes[0]}")
        out = out.unionByName(merge_candles(c1, s))
    return out


def with_watermark(trades: DataFrame, delay, order: list[str], key: str = "symbol", ts: str = "ts",
                   bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add `watermark` (null for a key's first row) and `is_late` to every row."""
    if to_micros(delay) < 0:
        raise ValueError("the watermark delay must not be negative")
    b = add_buckets(trades, [key], order[0], bucket_rows)
    scanned = prefix_aggregate(b, [key], order, [Prefix("_max_ts", "max", F.col(ts))])
    wm = F.timestamp_micros(F.unix_micros(F.col("_max_ts")) - F.lit(to_micros(delay)))
    return scanned.select(
        *[c for c in trades.columns],
        wm.alias("watermark"),
        F.coalesce(F.col(ts) < wm, F.lit(False)).alias("is_late"),
    )


def closed_by_watermark(c: DataFrame, on_time: DataFrame, delay, size, key: str = "symbol", ts: str = "ts") -> DataFrame:
    """Candles whose window end is at or before the key's final watermark."""
    final = on_time.groupBy(F.col(key).alias("symbol")).agg(F.max(ts).alias("_last_ts"))
    final_wm = F.timestamp_micros(F.unix_micros(F.col("_last_ts")) - F.lit(to_micros(delay)))
    j = c.join(final.select("symbol", final_wm.alias("_wm")), "symbol")
    return j.where(plus(F.col("open_time"), size) <= F.col("_wm")).select(*c.columns)


def time_ordered(candles: DataFrame, key: str = "symbol", time_col: str = "open_time") -> DataFrame:
    """Candles laid out for a file sink: each key's candles in one partition, in time order.

    There is no order across keys, so no global sort runs; a key's candles
    number one per window, so a busy key's partition stays small.
    """
    return candles.repartition(key).sortWithinPartitions(key, time_col)
