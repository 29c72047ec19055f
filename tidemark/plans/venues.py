"""Joins of the two trading venues of each symbol.

Venue north is topic 'trades.north' and south is 'trades.south'; a symbol's
trades on both form one stream in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timewin import window_start
from tidemark.operators.joins import join_final, join_product, join_running, join_window
from tidemark.operators.scan import DEFAULT_BUCKET_ROWS, Prefix, add_buckets, prefix_aggregate
from tidemark.operators.windows import tumbling
from tidemark.plans.trades import ORDER, load_trades, staged_trades
from tidemark.session import staged

VENUES = {"north": "trades.north", "south": "trades.south"}


def running_quotes(trades: DataFrame) -> DataFrame:
    """At each trade, the latest price so far on each venue (an as-of join both ways)."""
    j = join_running(trades, ["symbol"], ORDER, "topic",
                     {f"{v}_price": t for v, t in VENUES.items()}, "price")
    return j.select("topic", "partition", "offset", "symbol", "north_price", "south_price")


def spreads(quotes: DataFrame) -> DataFrame:
    """Spread between the venues once both have a price; the ratio is null at a zero north price."""
    q = quotes.where(F.col("north_price").isNotNull() & F.col("south_price").isNotNull())
    spread = F.abs(F.col("north_price") - F.col("south_price"))
    return q.select("topic", "partition", "offset", "symbol", "north_price", "south_price",
                    spread.alias("spread"), F.try_divide(spread, F.col("north_price")).alias("spread_pct"))


def first_last(trades: DataFrame) -> DataFrame:
    return join_final(trades, ["symbol"], ORDER, "topic", VENUES, "price").select(
        "symbol", "north_first", "north_last", "south_first", "south_last")


def pairs_per_window(trades: DataFrame, size="1s") -> DataFrame:
    """Every (north, south) pairing of a symbol's trades within each window of `size`."""
    t = trades.withColumn("window_start", window_start(F.col("ts"), size))
    def side(v):
        return t.where(F.col("topic") == VENUES[v]).select(
            "symbol", "window_start",
            F.col("partition").alias(f"{v}_partition"), F.col("offset").alias(f"{v}_offset"),
            F.col("price").alias(f"{v}_price"))

    return join_product(side("north"), side("south"), ["symbol", "window_start"])


def window_ends(trades: DataFrame, size="1m") -> DataFrame:
    """Per symbol and tumbling window of `size`: each venue's first and last price by arrival."""
    j = join_window(trades, ["symbol"], ORDER, "topic", VENUES, "price", lambda d: tumbling(d, "ts", size))
    return j.select("symbol", "window_id", "window_start", "window_end",
                    "north_first", "north_last", "south_first", "south_last")


def responses(trades: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each trade with the other venue's trade that answers it.

    Trades of one venue wait until the other venue trades; that trade answers
    them all and does not wait itself.  So the answer of a waiting trade is the
    next change of venue.  A venue that trades twice in a row has a trade waiting,
    and while the venues take turns from there, each trade of the other venue
    answers.  So a trade waits if its venue is the one that last traded twice in a
    row, or that traded first if none has yet.
    """
    both = trades.where(F.col("topic").isin(*VENUES.values()) & F.col("symbol").isNotNull()).select(*ORDER, "symbol", "price")
    buckets = add_buckets(both, ["symbol"], ORDER[0], bucket_rows)
    t = staged(prefix_aggregate(buckets, ["symbol"], ORDER, [Prefix("_before", "last", F.col("topic"))]), "venue-turns")
    turn = F.col("_before") != F.col("topic")
    t = prefix_aggregate(t, ["symbol"], ORDER, [
        Prefix("_waits", "last", F.when(~F.coalesce(turn, F.lit(False)), F.col("topic"))),
        Prefix("_answer", "next", F.when(turn, F.struct("partition", "offset", "price", "arrival"))),
    ], inclusive=True)
    return t.where((F.col("_waits") == F.col("topic")) & F.col("_answer").isNotNull()).select(
        "topic", "partition", "offset", "symbol", "price", F.col("_answer.partition").alias("answer_partition"),
        F.col("_answer.offset").alias("answer_offset"), F.col("_answer.price").alias("answer_price"),
        (F.unix_micros("_answer.arrival") - F.unix_micros("arrival")).alias("wait_us"))


def venue_response_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which venue leads, and how fast the other follows."""
    return responses(staged_trades(spark, base_dir))


def venue_running_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_quotes(staged_trades(spark, base_dir))


def exchange_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return spreads(running_quotes(staged_trades(spark, base_dir)))


def venue_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_last(load_trades(spark, base_dir))


def venue_pairs_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_per_window(load_trades(spark, base_dir))


def venue_minute_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both venues' opening and closing prices per symbol and minute, for cross-venue comparison."""
    return window_ends(load_trades(spark, base_dir), "1m")
