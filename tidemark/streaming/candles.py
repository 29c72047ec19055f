"""Streaming one-minute candles with a per-symbol watermark (exact mode).

Spark's own event-time watermark is global and drops rows only once their
window has closed, which gives other candles than a per-symbol watermark.
This job keeps, per symbol, the largest event time seen and the open
windows in `applyInPandasWithState`, and processes each micro-batch's rows
of a symbol in arrival order.  It emits a candle when its window end is at
or before the symbol's watermark, emits late trades as dead letters, and
emits all open windows when a flush row for the symbol arrives (streams
have no end-of-input signal, so the producer of the input sends one).

Rows of one symbol must reach the stream in arrival order across batches
(true for a log read in offset order).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.functions.timewin import interval_label, to_micros

OUT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.TimestampType()),
    T.StructField("close_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])
STATE_SCHEMA = T.StructType([T.StructField("max_ts", T.LongType()), T.StructField("windows", T.StringType())])

CANDLE_COLUMNS = ["symbol", "interval", "open_time", "close_time", "open", "high", "low", "close", "volume", "trade_count"]


def with_flush_rows(trades: DataFrame) -> DataFrame:
    """One flush row per symbol, to append after a symbol's last trade."""
    return trades.select("symbol").distinct().select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), F.lit(None).cast("timestamp").alias("arrival"), "symbol",
        F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("quantity"),
        F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("string").alias("trade_id"),
        F.lit(True).alias("flush"))


def _processor(size, delay):
    size_us, delay_us, label = to_micros(size), to_micros(delay), interval_label(size)

    def emit_candle(out, sym, start, w):
        out.append({"kind": "candle", "symbol": sym, "interval": label,
                    "open_time": pd.Timestamp(start, unit="us"), "close_time": pd.Timestamp(start + size_us - 1000, unit="us"),
                    "open": w[2], "high": w[3], "low": w[4], "close": w[7], "volume": w[8], "trade_count": w[9]})

    def run(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        sym = key[0]
        max_ts, windows = None, {}
        if state.exists:
            s = state.get
            max_ts = s[0]
            windows = {int(k): v for k, v in json.loads(s[1]).items()}
        pdf = pd.concat(list(pdfs), ignore_index=True)
        flushes = pdf[pdf["flush"].fillna(False).astype(bool)]
        rows = pdf[~pdf["flush"].fillna(False).astype(bool)].copy()
        rows["arr_us"] = rows["arrival"].astype("int64") // 1000
        rows["ts_us"] = rows["ts"].astype("int64") // 1000
        rows = rows.sort_values(["arr_us", "offset", "topic", "partition"], kind="mergesort")
        out = []
        for r in rows.itertuples(index=False):
            ts, seq = int(r.ts_us), (int(r.arr_us), int(r.offset))
            wm = None if max_ts is None else max_ts - delay_us
            if wm is not None and ts < wm:
                out.append({"kind": "late", "symbol": sym, "topic": r.topic, "partition": int(r.partition),
                            "offset": int(r.offset), "price": float(r.price), "quantity": float(r.quantity),
                            "ts": pd.Timestamp(ts, unit="us"), "trade_id": r.trade_id,
                            "watermark": pd.Timestamp(wm, unit="us"),
                            "window_start": pd.Timestamp(ts - ts % size_us, unit="us"),
                            "window_end": pd.Timestamp(ts - ts % size_us + size_us - 1000, unit="us")})
                continue
            max_ts = ts if max_ts is None else max(max_ts, ts)
            start = ts - ts % size_us
            p, q = float(r.price), float(r.quantity)
            w = windows.get(start)
            if w is None:
                windows[start] = [ts, list(seq), p, p, p, ts, list(seq), p, q, 1]
            else:
                if ts < w[0]:
                    w[0], w[1], w[2] = ts, list(seq), p
                w[3], w[4] = max(w[3], p), min(w[4], p)
                if ts > w[5]:
                    w[5], w[6], w[7] = ts, list(seq), p
                w[8] += q
                w[9] += 1
        if max_ts is not None:
            wm = max_ts - delay_us
            for start in sorted(s for s in windows if s + size_us <= wm):
                emit_candle(out, sym, start, windows.pop(start))
        if len(flushes):
            for start in sorted(windows):
                emit_candle(out, sym, start, windows[start])
            windows = {}
        if max_ts is not None:
            state.update((max_ts, json.dumps({str(k): v for k, v in windows.items()})))
        frame = pd.DataFrame(out, columns=[f.name for f in OUT_SCHEMA.fields])
        yield frame.astype(object).where(frame.notna(), None)

    return run


def candle_events(trades_stream: DataFrame, size="1m", delay="5s") -> DataFrame:
    """Per-symbol candle and late-trade events of a trade stream (with a `flush` column)."""
    return trades_stream.groupBy("symbol").applyInPandasWithState(
        _processor(size, delay), OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def write_events(events: DataFrame, batch_id: int, candles_path: str, late_path: str) -> None:
    """Route one batch of events: candles to the candle table, late trades to the dead letters."""
    ev = events.persist()
    try:
        ev.where(F.col("kind") == "candle").select(*CANDLE_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(candles_path, f"batch={batch_id}"))
        ev.where(F.col("kind") == "late").select(
            "topic", "partition", "offset", "symbol", "price", "quantity", "ts", "trade_id", "watermark",
            "window_start", "window_end"
        ).write.mode("overwrite").parquet(os.path.join(late_path, f"batch={batch_id}"))
    finally:
        ev.unpersist()


def start_candles(trades_stream: DataFrame, candles_path: str, late_path: str, checkpoint: str,
                  trigger: dict | None = None, size="1m", delay="5s"):
    events = candle_events(trades_stream, size, delay)
    writer = (events.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_events(df, bid, candles_path, late_path)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
