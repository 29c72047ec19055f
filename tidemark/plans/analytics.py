"""Per-symbol trade analytics: totals, lists, sliding and session windows,
arrival batches and alternative watermark clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timewin import plus, to_micros, window_start
from tidemark.operators.candles import candles
from tidemark.operators.scan import BUCKET, DEFAULT_BUCKET_ROWS, Prefix, add_buckets, prefix_aggregate
from tidemark.operators.windows import gap_grain, session_starts
from tidemark.plans.candles import DELAY, SIZE
from tidemark.plans.trades import ORDER, load_trades, staged_trades
from tidemark.session import staged
from tidemark.sources.tables import read_table


def _order_struct():
    return F.struct(*[F.col(c) for c in ORDER])


def trade_stats(trades: DataFrame) -> DataFrame:
    """Totals per symbol at end of input; first and last by arrival order."""
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.min_by("price", _order_struct()).alias("first_price"),
        F.max_by("price", _order_struct()).alias("last_price"),
        F.sum("quantity").alias("total_quantity"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def minute_lists(trades: DataFrame, size=SIZE) -> DataFrame:
    """Per symbol and minute: trade ids in arrival order, sorted distinct venues, count."""
    keyed_id = F.when(F.col("trade_id").isNotNull(), F.struct(*[F.col(c) for c in ORDER], F.col("trade_id")))
    agg = trades.groupBy("symbol", window_start(F.col("ts"), size).alias("window_start")).agg(
        F.array_sort(F.collect_list(keyed_id)).alias("_ids"),
        F.array_sort(F.collect_set("topic")).alias("venues"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return agg.select("symbol", "window_start", F.transform("_ids", lambda x: x["trade_id"]).alias("trade_ids"),
                      "venues", "trade_count")


def sliding_volume(trades: DataFrame, length="5m", step="1m") -> DataFrame:
    """Volume and count per symbol over windows of `length` starting every `step`.

    Trades are first summed per symbol and step; each step sum then feeds the
    `length / step` windows holding it, so the fan-out applies to sums, not rows.
    """
    n = to_micros(length) // to_micros(step)
    if n * to_micros(step) != to_micros(length):
        raise ValueError("length must be a multiple of step")
    per_step = trades.groupBy("symbol", window_start(F.col("ts"), step).alias("_s")).agg(
        F.sum("quantity").alias("_v"), F.count(F.lit(1)).alias("_c")
    )
    fanned = per_step.select(
        "symbol", "_s", "_v", "_c",
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"),
    ).withColumn("window_start", F.timestamp_micros(F.unix_micros(F.col("_s")) - F.col("_k") * F.lit(to_micros(step))))
    fanned = fanned.drop("_s")
    out = fanned.groupBy("symbol", "window_start").agg(F.sum("_v").alias("volume"), F.sum("_c").alias("trade_count"))
    return out.select("symbol", "window_start", plus(F.col("window_start"), length).alias("window_end"),
                      "volume", "trade_count")


def activity_sessions(trades: DataFrame, gap="30m", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Sessions of trades per symbol by event time: a step over `gap` starts a new one.

    Trades are first reduced to one row per symbol and `gap`-wide grain
    (first and last ts, count, volume): two trades of one grain are less
    than `gap` apart, so sessions split only between grains.  The split runs
    as bucketed prefix scans over the grains, and the sessions add up the
    grains' partial sums, so no trade is shuffled twice and no symbol is
    sorted in one task.
    """
    g = trades.where(F.col("ts").isNotNull()).groupBy("symbol", gap_grain(F.col("ts"), gap).alias("_grain")).agg(
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"),
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_v"),
    )
    g = session_starts(g, ["symbol"], gap, bucket_rows)
    s = g.groupBy("symbol", "window_start").agg(
        F.min("_lo").alias("session_start"), F.max("_hi").alias("session_close"),
        F.sum("_n").alias("trade_count"), F.sum("_v").alias("volume"),
    )
    return s.select("symbol", "session_start", "session_close", "trade_count", "volume",
                    (F.col("volume") / F.col("trade_count")).alias("mean_quantity"))


def arrival_batches(trades: DataFrame, max_size: int = 100, timeout="10s",
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Batches of each symbol's trades in arrival order.

    A batch closes after `max_size` trades, before a trade arriving more than
    `timeout` after the previous one, or at end of input.  The numbering is a
    chain of prefix scans (previous arrival, row index, start of the idle-gap
    run, batches before the run), each split by `scan`, so no symbol is
    handled by one task; only the final groups, of at most `max_size` trades,
    are collected.

    Each scan reads its input twice (rows and per-bucket summaries), so the
    row-level result of each step is staged before the next reads it;
    otherwise every step would recompute all earlier ones along both paths.
    """
    b = add_buckets(trades.select("symbol", *ORDER, "price"), ["symbol"], "arrival", bucket_rows)
    s1 = prefix_aggregate(b, ["symbol"], ORDER, [
        Prefix("_prev", "last", F.col("arrival")),
        Prefix("_idx", "count", F.lit(1)),
    ])
    gap = F.unix_micros(F.col("arrival")) - F.unix_micros(F.col("_prev")) > F.lit(to_micros(timeout))
    s1 = staged(s1.withColumn("_start", F.when(F.col("_prev").isNull() | gap, F.col("_idx"))), "arrival-batches")
    s2 = prefix_aggregate(s1, ["symbol"], ORDER, [Prefix("_run", "max", F.col("_start"))], inclusive=True)
    s2 = staged(s2.withColumn("_chunk", F.floor((F.col("_idx") - F.col("_run")) / F.lit(max_size))), "arrival-batches")

    runs = s2.groupBy("symbol", "_run").agg(F.count(F.lit(1)).alias("_len"))
    runs = runs.withColumn("_batches", F.ceil(F.col("_len") / F.lit(max_size)))
    runs = runs.withColumn(BUCKET, F.floor(F.col("_run") / F.lit(bucket_rows)))
    runs = prefix_aggregate(runs, ["symbol"], ["_run"], [Prefix("_before", "sum", F.col("_batches"))])
    runs = runs.select("symbol", "_run", F.coalesce(F.col("_before"), F.lit(0)).alias("_before"))

    numbered = s2.join(runs, ["symbol", "_run"]).withColumn("batch_no", (F.col("_before") + F.col("_chunk")).cast("long"))
    keyed_price = F.struct(*[F.col(c) for c in ORDER], F.col("price"))
    out = numbered.groupBy("symbol", "batch_no").agg(
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
        F.count(F.lit(1)).alias("trade_count"),
        F.array_sort(F.collect_list(keyed_price)).alias("_p"),
    )
    return out.select("symbol", "batch_no", "first_arrival", "last_arrival", "trade_count",
                      F.transform("_p", lambda x: x["price"]).alias("prices"))


def event_clock_flags(trades: DataFrame, wait="5s", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Lateness under an event clock that also advances with arrival time.

    With M the largest ts among a symbol's earlier trades and a_M the arrival
    of the first trade carrying it, watermark = M - wait + (arrival - a_M).
    M and a_M come from one prefix maximum of (ts, reversed arrival order).
    """
    key = F.struct(
        F.col("ts"), -F.unix_micros(F.col("arrival")), -F.col("offset"), F.col("arrival").alias("a")
    )
    b = add_buckets(trades, ["symbol"], "arrival", bucket_rows)
    s = prefix_aggregate(b, ["symbol"], ORDER, [Prefix("_m", "max", key)])
    wm_us = (
        F.unix_micros(F.col("_m")["ts"]) - F.lit(to_micros(wait))
        + (F.unix_micros(F.col("arrival")) - F.unix_micros(F.col("_m")["a"]))
    )
    wm = F.when(F.col("_m").isNotNull(), F.timestamp_micros(wm_us))
    return s.select("topic", "partition", "offset", "symbol", "ts", wm.alias("watermark"),
                    F.coalesce(F.col("ts") < wm, F.lit(False)).alias("is_late"))


def heartbeat_flags(trades: DataFrame, ticks: DataFrame, delay=DELAY,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per-symbol watermarks that outside clock ticks also advance.

    Ticks join the arrival order at `sent_at` (before trades at equal times)
    and raise the watermark of every symbol seen before them to
    `tick_time - delay`.  The largest tick so far is one prefix maximum over all
    trades and ticks, whatever their symbol.  It counts for a symbol once it has
    grown since the symbol's first trade.  Until then only smaller ticks may have
    come since; those few are found by the maximum they share with that first
    trade and merged into the symbol's own sequence.
    """
    # Ticks have no symbol, so they come first at equal times.
    order = ["_time", "symbol", "offset", "topic", "partition"]
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("topic", "string"), ("partition", "int"), ("symbol", "string"))]
    rows = trades.where(F.col("symbol").isNotNull()).withColumnsRenamed({"arrival": "_time", "ts": "_v"})
    beats = ticks.select(F.col("sent_at").alias("_time"), F.col("tick_id").alias("offset"), *nothing, F.col("tick_time").alias("_v"))
    largest = Prefix("_tick", "max", F.when(F.col("symbol").isNull(), F.col("_v")))

    def with_largest_tick(df: DataFrame, inclusive: bool = False) -> DataFrame:
        return prefix_aggregate(add_buckets(df, [], "_time", bucket_rows, store_starts=True), [], order, [largest], inclusive).drop(BUCKET)

    traded = with_largest_tick(rows.unionByName(beats, allowMissingColumns=True)).where(F.col("symbol").isNotNull())
    traded = staged(traded, "ticks-so-far").withColumn("_kind", F.lit(1))
    at_first = F.min_by(F.struct("_time", "_tick"), F.struct(*order))
    first = traded.groupBy("symbol").agg(at_first.alias("_f")).select("symbol", F.col("_f._time").alias("_since"), F.col("_f._tick").alias("_known"))
    smaller = (with_largest_tick(beats, inclusive=True).drop("symbol").withColumn("_kind", F.lit(0))
               .join(first, (F.col("_tick") == F.col("_known")) & (F.col("_time") > F.col("_since"))).drop("_since", "_known"))
    merged = add_buckets(traded.unionByName(staged(smaller, "smaller-ticks"), allowMissingColumns=True), ["symbol"], "_time", bucket_rows,
                         store_starts=True)
    # The largest tick never falls, so the smallest one seen at a symbol's earlier trades is that of its first.
    own = prefix_aggregate(merged, ["symbol"], ["_time", "_kind", "offset", "topic", "partition"],
                           [Prefix("_max", "max", F.col("_v")), Prefix("_first", "min", F.struct("_tick"))])
    known = F.col("_first._tick")
    grown = F.when(F.col("_first").isNotNull() & (known.isNull() | (F.col("_tick") > known)), F.col("_tick"))
    wm = F.timestamp_micros(F.unix_micros(F.greatest("_max", grown)) - F.lit(to_micros(delay)))
    flags = own.where("_kind = 1").withColumn("watermark", wm).withColumnsRenamed({"_time": "arrival", "_v": "ts"})
    return flags.select(*trades.columns, "watermark", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)).alias("is_late"))


# Jobs over a table folder -------------------------------------------------

def symbol_trade_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade_stats(load_trades(spark, base_dir))


def minute_trade_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return minute_lists(load_trades(spark, base_dir))


def volume_sliding_5m(spark: SparkSession, base_dir: str) -> DataFrame:
    return sliding_volume(load_trades(spark, base_dir))


def symbol_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_sessions(load_trades(spark, base_dir))


def trade_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_batches(staged_trades(spark, base_dir))


def event_clock_late(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_clock_flags(staged_trades(spark, base_dir))


def candles_heartbeat(spark: SparkSession, base_dir: str) -> DataFrame:
    trades = staged_trades(spark, base_dir).drop("trade_id")
    flagged = heartbeat_flags(trades, read_table(spark, base_dir, "clock_ticks"))
    return candles(flagged.where(~F.col("is_late")), SIZE, ORDER)
