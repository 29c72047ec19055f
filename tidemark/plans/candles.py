"""Candle jobs over the trade log.

The one-minute candle job takes each symbol's trades in arrival order with a
5-second watermark delay, sets late trades aside and flushes open windows at
end of input, so every (symbol, minute) holding on-time trades gives exactly
one candle.  The other jobs are views of the same computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timewin import interval_label, iso_utc, to_micros, window_close, window_start
from tidemark.operators.candles import (
    candles,
    closed_by_watermark,
    merge_candles,
    multi_interval,
    ohlcv_exprs,
    with_watermark,
)
from tidemark.operators.scan import DEFAULT_BUCKET_ROWS
from tidemark.plans.trades import ORDER, load_trades, staged_trades
from tidemark.session import staged
from tidemark.sources.record_log import to_records

DELAY = "5s"
SIZE = "1m"


def flag_late(trades: DataFrame, delay=DELAY, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    return with_watermark(trades, delay, ORDER, bucket_rows=bucket_rows)


def stream_candles(flagged: DataFrame, size=SIZE) -> DataFrame:
    """Candles of the on-time trades, open windows flushed."""
    return candles(flagged.where(~F.col("is_late")), size, ORDER)


def late_dead_letters(flagged: DataFrame, size=SIZE) -> DataFrame:
    start = window_start(F.col("ts"), size)
    return flagged.where("is_late").select(
        "topic", "partition", "offset", "symbol", "price", "quantity", "ts", "trade_id", "watermark",
        start.alias("window_start"), window_close(start, size).alias("window_end"),
    )


def late_revisions(flagged: DataFrame, size=SIZE) -> DataFrame:
    """Candles recomputed over on-time and late trades, for windows that got late trades.

    One aggregate over all trades yields both the candle and its late count,
    so finding the affected windows costs no extra shuffle or join.
    """
    start = window_start(F.col("ts"), size).alias("open_time")
    agg = flagged.groupBy("symbol", start).agg(*ohlcv_exprs(ORDER), F.count_if(F.col("is_late")).alias("late_count"))
    return agg.where("late_count > 0").select(
        "symbol", F.lit(interval_label(size)).alias("interval"), "open_time",
        window_close(F.col("open_time"), size).alias("close_time"),
        "open", "high", "low", "close", "volume", "trade_count", "late_count",
    )


def alert_on_late(flagged: DataFrame, threshold: int = 100, hold="5m") -> DataFrame:
    """One row: the late total, the arrival of the late trade that passes the
    threshold, and when the alert fires after holding for `hold`.

    Only the first `threshold + 1` late trades in arrival order are needed to
    find the crossing, so a distributed top-k replaces any global sort.
    """
    late = flagged.where("is_late").select(*ORDER)
    first = late.orderBy(*ORDER).limit(threshold + 1)
    crossing = first.agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col("arrival"), F.struct(*[F.col(c) for c in ORDER])).alias("_at"),
    ).select(F.when(F.col("_n") > threshold, F.col("_at")).alias("crossed_at"))
    total = late.agg(F.count(F.lit(1)).alias("late_total"))
    crossed = crossing.scalar()
    return total.select(
        "late_total",
        crossed.alias("crossed_at"),
        F.timestamp_micros(F.unix_micros(crossed) + F.lit(to_micros(hold))).alias("alert_at"),
    )


def publish_records(c: DataFrame, topic: str = "candles.1m") -> DataFrame:
    """Candles as keyed JSON records: key the symbol, value the candle."""
    value = F.to_json(
        F.struct(
            "symbol", "interval",
            iso_utc(F.col("open_time")).alias("open_time"),
            iso_utc(F.col("close_time")).alias("close_time"),
            "open", "high", "low", "close", "volume", "trade_count",
        )
    )
    return to_records(c.select("symbol", value.alias("_value")), topic, "symbol", "_value")


# Jobs over a table folder -------------------------------------------------

def _flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_late(staged_trades(spark, base_dir))


def ohlcv_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly candles over all trades; no watermark."""
    return candles(load_trades(spark, base_dir), "1h", ORDER)


def ohlcv_fold_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute candles whose open and close are the first and last arrivals."""
    return candles(load_trades(spark, base_dir), SIZE, ORDER, fold_order=True)


def candles_stream_1m(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_candles(_flagged(spark, base_dir))


def staged_minute_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-minute candles, staged once for jobs that read them along several branches
    (roll-ups to several sizes, the EMA's rows and bucket summaries)."""
    return staged(candles_stream_1m(spark, base_dir), "minute-candles")


def candle_merge_5m(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_candles(candles_stream_1m(spark, base_dir), "5m")


def candles_multi_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_interval(staged_minute_candles(spark, base_dir), ["1m", "5m", "15m", "1h"])


def _staged_flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged trades staged once, for jobs that read them more than once."""
    return staged(_flagged(spark, base_dir), "flagged-trades")


def candles_closed_only(spark: SparkSession, base_dir: str) -> DataFrame:
    flagged = _staged_flagged(spark, base_dir)
    on_time = flagged.where(~F.col("is_late"))
    return closed_by_watermark(candles(on_time, SIZE, ORDER), on_time, DELAY, SIZE)


def candles_late(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_dead_letters(_flagged(spark, base_dir))


def trades_late_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _flagged(spark, base_dir).select("topic", "partition", "offset", "symbol", "ts", "watermark", "is_late")


def candles_late_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_revisions(_flagged(spark, base_dir))


def late_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_on_late(_staged_flagged(spark, base_dir))


def candles_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_records(candles_stream_1m(spark, base_dir))
