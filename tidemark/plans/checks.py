"""Checks of prices and strategies: triangles of markets, flagged trades, a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timewin import to_micros
from tidemark.operators.rounds import join_rounds
from tidemark.operators.scan import HELD_BUCKET_ROWS
from tidemark.plans.indicators import anomalies, market_indicators
from tidemark.plans.trades import ORDER, load_trades, staged_trades
from tidemark.plans.venues import VENUES
from tidemark.sources.tables import read_table

TRIANGLE = ["direct_symbol", "leg_symbol", "cross_symbol"]


def triangles(markets: DataFrame) -> DataFrame:
    """Three markets that lead from one asset to another directly and through a third."""
    side = lambda name, base, quote: markets.select(
        F.col("symbol").alias(f"{name}_symbol"), F.col("base_asset").alias(base), F.col("quote_asset").alias(quote))
    found = side("direct", "b", "q").join(side("leg", "b", "m"), "b").join(side("cross", "m", "q"), ["m", "q"])
    return found.where("b != m and m != q and b != q").select(*TRIANGLE)


def triangle_prices(trades: DataFrame, markets: DataFrame, bucket_rows: int = HELD_BUCKET_ROWS) -> DataFrame:
    """Each triangle's direct price against its price through the third asset.

    A row needs a new trade in all three markets since the row before.  A trade is
    copied to the triangles of its market; their number depends on the markets alone.
    """
    sides = [s.removesuffix("_symbol") for s in TRIANGLE]
    roles = F.explode(F.array(*[F.struct(F.col(f"{s}_symbol").alias("symbol"), F.lit(s).alias("role")) for s in sides]))
    members = triangles(markets).select(*TRIANGLE, roles.alias("_r")).select(*TRIANGLE, "_r.symbol", "_r.role")
    priced = trades.select("symbol", "price", *ORDER).join(members, "symbol").drop("symbol")
    done = join_rounds(priced, TRIANGLE, ORDER, "role", {f"{s}_price": s for s in sides}, "price", bucket_rows)
    through = F.col("leg_price") * F.col("cross_price")
    return done.select(*TRIANGLE, "round", F.col("arrival").alias("completed_at"), *[f"{s}_price" for s in sides],
                       (F.try_divide(through, F.col("direct_price")) - 1).alias("gap"))


def reviewed_anomalies(judged: DataFrame, trades: DataFrame, within="60s", tolerance: float = 0.2) -> DataFrame:
    """Each flagged trade with the other venue's trades that arrived within `within` of it.

    It is confirmed if one of their prices lies within `tolerance` of its own.  Arrivals
    are cut into stretches of `within`, so a trade meets those of three stretches only.
    """
    reach = to_micros(within)
    stretch = lambda at: F.floor(F.unix_micros(at) / reach)
    north, south = VENUES.values()
    kept = ["topic", "partition", "offset", "symbol", "arrival", "price", "ma"]
    asked = judged.where(F.col("is_anomaly") & F.col("topic").isin(north, south)).select(
        *kept, F.when(F.col("topic") == north, south).otherwise(north).alias("_venue"),
        F.explode(F.sequence(stretch("arrival") - 1, stretch("arrival") + 1)).alias("_stretch"))
    near = trades.select(F.col("topic").alias("_venue"), "symbol", stretch("arrival").alias("_stretch"),
                         F.col("arrival").alias("_at"), F.col("price").alias("_price"))
    same = [asked[c] == near[c] for c in ("_venue", "symbol", "_stretch")]
    close = F.abs(F.unix_micros("_at") - F.unix_micros(asked["arrival"])) <= reach
    met = asked.join(near, [*same, close], "left").select(*[asked[c] for c in kept], "_price")
    agrees = F.abs(F.col("_price") - F.col("price")) <= tolerance * F.abs("price")
    return met.groupBy(*kept).agg(F.count("_price").alias("neighbours"), F.min("_price").alias("neighbour_low"),
                                  F.max("_price").alias("neighbour_high"), F.bool_or(agrees).alias("confirmed"))


def backtest(indicators: DataFrame, least: float = 0.0001) -> DataFrame:
    """Per symbol, the return of holding it only after candles with `macd > least * close`, and of holding it throughout.

    The strategy's value is the running product of the returns it takes part in.  A
    symbol has one row a minute at most, so its window stays small.
    """
    by_time = Window.partitionBy("symbol").orderBy("open_time")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = indicators.where("close > 0").withColumn("holds", F.col("macd") > least * F.col("close"))
    c = c.withColumns({"held": F.lag("holds", 1, False).over(by_time), "growth": F.ln(F.col("close") / F.lag("close").over(by_time))})
    c = c.withColumn("value", F.exp(F.sum(F.when(F.col("held"), F.col("growth")).otherwise(0.0)).over(so_far)))
    c = c.withColumn("peak", F.max("value").over(so_far))
    return c.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("candles"), F.count_if(F.col("holds") & ~F.col("held")).alias("entries"),
        (F.max_by("value", "open_time") - 1).alias("strategy_return"),
        (F.max_by("close", "open_time") / F.min_by("close", "open_time") - 1).alias("hold_return"),
        F.max((F.col("peak") - F.col("value")) / F.col("peak")).alias("max_drawdown"))


# Jobs over a table folder -------------------------------------------------

def triangle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between direct and indirect prices, to find triangular arbitrage."""
    return triangle_prices(load_trades(spark, base_dir), read_table(spark, base_dir, "markets"))


def anomaly_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged trades beside the other venue's, to tell price moves from faulty prices."""
    trades = staged_trades(spark, base_dir)
    return reviewed_anomalies(anomalies(trades, keep=["arrival"]), trades)


def macd_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What holding each symbol only while its MACD is positive would have earned."""
    return backtest(market_indicators(spark, base_dir))
