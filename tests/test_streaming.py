"""Streaming jobs equal their batch forms, across a stop and restart."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tidemark.plans.candles import candles_late, candles_stream_1m
from tidemark.plans.trades import load_trades, trades_ingest, trades_quarantine
from tidemark.streaming.candles import start_candles


def _split_write(table: pa.Table, folder: str, parts: int, start: int = 0):
    n = table.num_rows
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def _append_parts(df, folder, parts, first):
    """Append `parts` files of `df` in arrival order, one write each, so file times follow arrival."""
    from pyspark.sql import Window

    n = df.count()
    ranked = df.withColumn("_rn", F.row_number().over(Window.orderBy("arrival", "offset", "topic", "partition")) - 1)
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        ranked.where((F.col("_rn") >= lo) & (F.col("_rn") < hi)).drop("_rn").coalesce(1) \
            .write.mode("append").parquet(folder)


def test_stream_candles_equal_batch_after_restart(spark, base):
    from tidemark.streaming.candles import with_flush_rows

    work = tempfile.mkdtemp(prefix="tidemark-candles-")
    src, cand, late, ckpt = (os.path.join(work, x) for x in ("src", "candles", "late", "ckpt"))
    trades = load_trades(spark, base).withColumn("flush", F.lit(False)).cache()
    n = trades.count()
    first_half = trades.orderBy("arrival", "offset", "topic", "partition").limit(n // 2).cache()
    rest = trades.join(first_half.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
    _append_parts(first_half, src, 2, 0)
    schema = trades.schema

    def reader():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)

    start_candles(reader(), cand, late, ckpt).awaitTermination()
    _append_parts(rest, src, 2, 2)
    with_flush_rows(trades).select(*trades.columns).coalesce(1).write.mode("append").parquet(src)
    start_candles(reader(), cand, late, ckpt).awaitTermination()
    cols = ["symbol", "interval", "open_time", "close_time", "open", "high", "low", "close", "trade_count"]
    assert _rows(spark.read.parquet(cand), cols) == _rows(candles_stream_1m(spark, base), cols)
    lcols = ["topic", "partition", "offset", "watermark", "window_start", "window_end"]
    assert _rows(spark.read.parquet(late), lcols) == _rows(candles_late(spark, base), lcols)
