"""Indicators over candles and trades: EMA, MACD, price anomalies, serving view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timewin import to_micros
from tidemark.operators.ema import ema
from tidemark.plans.candles import staged_minute_candles
from tidemark.plans.trades import ORDER, load_trades, staged_trades
from tidemark.sources.tables import read_table


def with_macd(c: DataFrame, fast: int = 12, slow: int = 26) -> DataFrame:
    """EMAs of the close (k = 2 / (n + 1)) per symbol in open_time order, and their difference."""
    e = ema(c, ["symbol"], ["open_time"], "close",
            {f"ema_{fast}": 2.0 / (fast + 1), f"ema_{slow}": 2.0 / (slow + 1)})
    return e.withColumn("macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))


def anomalies(trades: DataFrame, alpha: float = 0.1, threshold: float = 0.2, keep: Sequence[str] = ()) -> DataFrame:
    """Moving average of the price, updated before each trade is judged; a trade
    is flagged when it strays from it by more than `threshold` (never when ma is 0).
    `keep` names further columns of the trades to return."""
    e = ema(trades, ["symbol"], ORDER, "price", {"ma": alpha})
    flagged = F.when(F.col("ma") != 0, F.abs(F.col("price") - F.col("ma")) / F.col("ma") > threshold)
    return e.select("topic", "partition", "offset", "symbol", "ts", "price", "ma",
                    F.coalesce(flagged, F.lit(False)).alias("is_anomaly"), *keep)


def branch(df: DataFrame, predicate) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matching, the rest); a null predicate counts as false."""
    p = F.coalesce(predicate, F.lit(False))
    return df.where(p), df.where(~p)


def latest_per_symbol(ind: DataFrame, as_of, expiry="3600s") -> DataFrame:
    """Latest indicator row per symbol, kept when updated after `as_of - expiry`.

    `as_of` is a Column (a scalar subquery or a literal timestamp).
    """
    last = ind.groupBy("symbol").agg(F.max_by(F.struct("close", "ema_12", "ema_26", "macd", "close_time"),
                                              F.col("open_time")).alias("_r"))
    cutoff = F.timestamp_micros(F.unix_micros(as_of) - F.lit(to_micros(expiry)))
    return last.where(F.col("_r.close_time") > cutoff).select(
        "symbol", "_r.close", "_r.ema_12", "_r.ema_26", "_r.macd", F.col("_r.close_time").alias("updated_at"))


def market_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_macd(staged_minute_candles(spark, base_dir)).select(
        "symbol", "open_time", "close", "ema_12", "ema_26", "macd")


def latest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    ind = with_macd(staged_minute_candles(spark, base_dir))
    as_of = read_table(spark, base_dir, "trade_log").agg(F.max("timestamp")).scalar()
    return latest_per_symbol(ind, as_of)


def price_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies(staged_trades(spark, base_dir))
