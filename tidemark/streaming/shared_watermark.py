"""One-minute candles under Spark's own watermark, which all symbols share.

Spark keeps the largest event time of all trades so far, less a delay, and closes
a window for every symbol once that has passed its end; later trades for it are
dropped.  This needs no state of our own and no order within a symbol, but a slow
symbol loses trades to a fast one.  `watermark_differences` shows what that costs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timewin import interval_label
from tidemark.operators.candles import CANDLE_COLUMNS, ohlcv_exprs
from tidemark.plans.candles import flag_late, stream_candles
from tidemark.plans.trades import ORDER, load_trades, staged_trades
from tidemark.session import scratch_dir, staged
from tidemark.streaming.replay import replayed

STEPS = 12


def shared_watermark_candles(trades: DataFrame, size: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Closed candles of a stream of trades, each emitted once.  `size` and `delay` are Spark intervals."""
    closed = (trades.withWatermark("ts", delay).groupBy("symbol", F.window("ts", size).alias("w"))
              .agg(*ohlcv_exprs(ORDER)))
    label = interval_label(size.replace(" ", "").rstrip("s").replace("minute", "m").replace("second", "s").replace("hour", "h"))
    return closed.select("symbol", F.lit(label).alias("interval"), F.col("w.start").alias("open_time"),
                         (F.col("w.end") - F.expr("interval 1 millisecond")).alias("close_time"), *CANDLE_COLUMNS[4:])


def run_candles(trades: DataFrame, path: str, checkpoint: str) -> None:
    """Append the closed candles of all trades available to a table; called again, it goes on from there."""
    (shared_watermark_candles(trades).writeStream.format("parquet").option("path", path)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def replayed_candles(trades: DataFrame) -> DataFrame:
    """Candles of stored trades, replayed as a stream in order of arrival."""
    out = scratch_dir(trades.sparkSession, "shared-watermark")
    run_candles(replayed(trades, "arrival", STEPS), f"{out}/candles", f"{out}/state")
    return trades.sparkSession.read.parquet(f"{out}/candles")


def trades_native_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles of the whole log under the shared watermark."""
    return replayed_candles(load_trades(spark, base_dir))


def watermark_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles that differ between a watermark per symbol and a shared one, with the run time of both jobs.

    `difference` is `changed`, `missing` (no such candle under the shared
    watermark, or its window never closed) or `extra`.  Both times include reading the
    trades from the log, which is done once.
    """
    began = time.monotonic()
    trades = staged_trades(spark, base_dir)
    read = time.monotonic()
    own = staged(stream_candles(flag_late(trades)), "own-watermark")
    between = time.monotonic()
    shared = replayed_candles(trades)
    ended = time.monotonic()
    values = CANDLE_COLUMNS[4:]
    a = own.select("symbol", "open_time", F.struct(*values).alias("own"))
    b = shared.select("symbol", "open_time", F.struct(*values).alias("shared"))
    # sums of the same volumes may differ in their last digits
    same = F.lit(True)
    for value in values:
        same &= F.abs(F.col(f"own.{value}") - F.col(f"shared.{value}")) <= 1e-9 * F.abs(F.col(f"own.{value}"))
    kind = F.when(F.col("shared").isNull(), "missing").when(F.col("own").isNull(), "extra").when(~same, "changed")
    return (a.join(b, ["symbol", "open_time"], "full").withColumn("difference", kind).where("difference is not null")
            .select("symbol", "open_time", "difference", F.col("own.trade_count").alias("trade_count"),
                    F.col("shared.trade_count").alias("shared_trade_count"),
                    F.lit(round(between - began, 3)).alias("own_seconds"), F.lit(round(read - began + ended - between, 3)).alias("shared_seconds")))
