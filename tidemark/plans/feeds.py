"""Reports on the feeds of the trade log and on those who read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timewin import to_micros, window_start
from tidemark.functions.trades import parse_trades
from tidemark.operators.scan import BUCKET, DEFAULT_BUCKET_ROWS, Prefix, add_buckets, prefix_aggregate
from tidemark.plans.trades import ORDER, load_trades
from tidemark.session import staged
from tidemark.sources.record_log import POSITION
from tidemark.sources.tables import read_table

DELAYS = ["2s", "5s", "10s", "30s", "60s", "300s"]


def record_outcomes(log: DataFrame) -> DataFrame:
    """Every row of the log with its feed source and what the ingest does with it.

    'redelivered' is a further copy of a log position, 'retried' a valid trade sent
    again under its trade_id; invalid records have their reason, the others are 'kept'.
    """
    source = F.get(F.filter("headers", lambda h: h["key"] == "source"), F.lit(0))["value"].cast("string")
    rows = log.select(*POSITION, F.col("timestamp").alias("arrival"), F.coalesce(source, F.lit("")).alias("source"), "value")
    parsed = parse_trades(rows, "value", keep=[*POSITION, "arrival", "source"])
    sent = parsed.withColumn("_id", F.when(F.col("reason").isNull(), F.col("trade_id")))
    group = Window.partitionBy("_id", *[F.when(F.col("_id").isNull(), F.col(c)) for c in POSITION]).orderBy(*ORDER)
    position = F.struct(*POSITION)
    outcome = (F.when(F.row_number().over(group) == 1, F.coalesce("reason", F.lit("kept")))
               .when(F.lag(position).over(group) == position, "redelivered").otherwise("retried"))
    return sent.select(*POSITION, "source", outcome.alias("outcome"))


def audit(log: DataFrame) -> DataFrame:
    """Rows of the log by topic, source and outcome, with their share of the source's rows."""
    counts = record_outcomes(log).groupBy("topic", "source", "outcome").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("topic", "source"))
    return counts.withColumn("share", F.col("records") / total)


def delay_effects(trades: DataFrame, delays: list[str], size="1m", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Late trades, windows they spoil, and the wait for a window's candle, per symbol and watermark delay.

    How far a trade lags behind the largest earlier event time decides its lateness
    under every delay, so one scan serves them all.  A window closes at the first trade
    that is `delay` past its end.  Such a trade has the largest event time so far; those
    trades are in order of both times, and a second scan, backwards in event time,
    finds the next one after each window.
    """
    rows = add_buckets(trades.select("symbol", "ts", *ORDER), ["symbol"], ORDER[0], bucket_rows)
    scanned = prefix_aggregate(rows, ["symbol"], ORDER, [Prefix("_top", "max", F.col("ts"))])
    scanned = staged(scanned.select("symbol", "ts", "arrival", "_top"), "delays")
    lag = F.unix_micros("_top") - F.unix_micros("ts")
    per_delay = [F.struct(F.lit(to_micros(d)).alias("_delay"), F.count_if(lag > to_micros(d)).alias("_late")) for d in delays]
    windows = (scanned.groupBy("symbol", window_start(F.col("ts"), size).alias("_start"))
               .agg(F.count(F.lit(1)).alias("_trades"), F.array(*per_delay).alias("_d"))
               .select("symbol", "_start", "_trades", F.inline("_d")))

    end = F.unix_micros("_start") + to_micros(size)
    back = lambda micros: F.timestamp_micros(-micros)
    tops = scanned.where("_top is null or ts > _top").select(
        "symbol", back(F.unix_micros("ts")).alias("_back"), F.lit(0).alias("_asks"), "arrival",
        *[F.lit(None).cast("long").alias(c) for c in ("_end", "_delay", "_trades", "_late")])
    asked = windows.select("symbol", back(end + F.col("_delay")).alias("_back"), F.lit(1).alias("_asks"),
                           F.lit(None).cast("timestamp").alias("arrival"), end.alias("_end"), "_delay", "_trades", "_late")
    timed = add_buckets(tops.union(asked), ["symbol"], "_back", bucket_rows)
    closed = prefix_aggregate(timed, ["symbol"], ["_back", "_asks", "_end"], [Prefix("_closed", "last", F.col("arrival"))])
    wait = F.when(F.col("_late") < F.col("_trades"), F.unix_micros("_closed") - F.col("_end"))
    return closed.where("_asks = 1").groupBy("symbol", (F.col("_delay") / 1_000_000).cast("int").alias("delay_s")).agg(
        F.sum("_trades").alias("trades"), F.sum("_late").alias("late_trades"), F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("_late") > 0).alias("spoiled_windows"), (F.avg(wait) / 1_000_000).alias("mean_wait_s"))


def waiting_records(log: DataFrame, commits: DataFrame, bucket_rows: int = 100_000) -> DataFrame:
    """Per committed offset and time: how many records had arrived but were not read, and since when.

    A partition's records are cut into stretches of arrival time.  A stretch that lies
    wholly after the offset and before the time counts as one number; only the few that
    it cuts, which are about two in a log in order, are read record by record.
    """
    place = ["topic", "partition"]
    point = [*place, "committed_offset", "committed_at"]
    records = log.groupBy(*POSITION).agg(F.min("timestamp").alias("_at"))
    records = staged(add_buckets(records, place, "_at", bucket_rows), "waiting")
    stretches = records.groupBy(*place, BUCKET).agg(
        F.min("offset").alias("_low"), F.max("offset").alias("_high"), F.min("_at").alias("_from"), F.max("_at").alias("_to"),
        F.count(F.lit(1)).alias("_n"))
    met = commits.select(*point).distinct().join(stretches, place).where("_high >= committed_offset and _from <= committed_at")
    inside = (F.col("_low") >= F.col("committed_offset")) & (F.col("_to") <= F.col("committed_at"))
    cut = met.where(~inside).select(*point, BUCKET).join(records, [*place, BUCKET])
    cut = cut.where("offset >= committed_offset and _at <= committed_at").select(*point, F.lit(1).alias("_n"), F.col("_at").alias("_from"))
    return met.where(inside).select(*point, "_n", "_from").union(cut).groupBy(*point).agg(
        F.sum("_n").alias("waiting"), F.min("_from").alias("since"))


def backlog(log: DataFrame, commits: DataFrame, bucket_rows: int = 100_000) -> DataFrame:
    """Per consumer group and hour: commits, returns to an earlier offset, and the largest backlog."""
    place = ["group_id", "topic", "partition"]
    earlier = Window.partitionBy(*place).orderBy(F.unix_micros("committed_at")).rangeBetween(Window.unboundedPreceding, -1)
    moves = commits.withColumn("_rewind", F.col("committed_offset") < F.max("committed_offset").over(earlier))
    waited = moves.join(waiting_records(log, commits, bucket_rows), ["topic", "partition", "committed_offset", "committed_at"], "left")
    wait = F.unix_micros("committed_at") - F.unix_micros("since")
    return waited.groupBy("group_id", window_start(F.col("committed_at"), "1h").alias("hour")).agg(
        F.count(F.lit(1)).alias("commits"), F.count_if("_rewind").alias("rewinds"),
        F.max(F.coalesce("waiting", F.lit(0))).alias("max_waiting"), F.max(F.coalesce(wait, F.lit(0))).alias("max_wait_us"))


# Jobs over a table folder -------------------------------------------------

def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every record, by feed source, to find faulty feeds."""
    return audit(read_table(spark, base_dir, "trade_log"))


def watermark_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each watermark delay costs in late trades and in waiting, to choose one."""
    return delay_effects(load_trades(spark, base_dir), DELAYS)


def consumer_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each consumer group fell behind the log, hour by hour, and when it went back."""
    return backlog(read_table(spark, base_dir, "trade_log"), read_table(spark, base_dir, "offset_commits"))
