"""From the raw record log to typed trades.

`trades(log)` is the input of every trade job: valid records, one per log
position, with producer retries (same trade_id sent again later) removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.trades import parse_trades
from tidemark.sources.record_log import POSITION
from tidemark.session import staged
from tidemark.sources.tables import read_table

TRADE_COLUMNS = ["topic", "partition", "offset", "arrival", "symbol", "price", "quantity", "ts", "trade_id"]

# Arrival order of trades: record time, then offset; topic and partition make it total.
ORDER = ["arrival", "offset", "topic", "partition"]


def parsed_records(log: DataFrame) -> DataFrame:
    """Every stored record with its parse: TRADE_COLUMNS plus `reason` (null when valid).

    The raw value is parsed once and dropped, so later shuffles carry typed columns only.
    """
    rec = log.select("topic", "partition", "offset", F.col("timestamp").alias("arrival"), "value")
    return parse_trades(rec, "value", keep=["topic", "partition", "offset", "arrival"])


def first_arrivals(valid: DataFrame) -> DataFrame:
    """Keep one row per log position and, among rows sharing a trade_id, the first arrival.

    Both kinds of duplicate are removed in one shuffle: rows with a trade_id
    group by it, rows without one by their position.
    """
    no_id = F.col("trade_id").isNull()
    w = Window.partitionBy(
        F.col("trade_id"),
        F.when(no_id, F.col("topic")),
        F.when(no_id, F.col("partition")),
        F.when(no_id, F.col("offset")),
    ).orderBy(*ORDER)
    return valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def trades_from_log(log: DataFrame) -> DataFrame:
    """Typed, deduplicated trades of a record log."""
    valid = parsed_records(log).where(F.col("reason").isNull())
    return first_arrivals(valid).select(*TRADE_COLUMNS)


def quarantine_from_log(log: DataFrame) -> DataFrame:
    """Invalid records, one per position, with the stored value and the first failing reason."""
    rec = log.select("topic", "partition", "offset", F.col("timestamp").alias("arrival"), "value")
    parsed = parse_trades(rec.withColumn("_raw", F.col("value")), "_raw",
                          keep=["topic", "partition", "offset", "arrival", "value"])
    bad = parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "arrival", "value", "reason")
    return bad.dropDuplicates(POSITION)


def strict_from_log(log: DataFrame) -> DataFrame:
    """All records typed, failing the whole job on the first invalid one.

    The check sits in a filter, so no column selection can prune it away, and
    the failing task names the record's position.  Retries are kept.
    """
    rec = parsed_records(log)
    message = F.concat(
        F.lit("invalid trade record at topic="), F.col("topic"),
        F.lit(" partition="), F.col("partition").cast("string"),
        F.lit(" offset="), F.col("offset").cast("string"),
        F.lit(": "), F.col("reason"),
    )
    gate = F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return rec.where(gate).dropDuplicates(POSITION).select(*TRADE_COLUMNS)


def enrich_with_markets(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Left join of trades to the market reference table on the exact symbol.

    The market table is a fixed-size dimension; the join is left to the
    planner, which broadcasts it when its measured size is under the
    broadcast threshold.
    """
    m = markets.select("symbol", "base_asset", "quote_asset", "tick_size", "lot_size", "status")
    return trades.join(m, "symbol", "left").select(
        "topic", "partition", "offset", "symbol", "ts", "price", "quantity",
        "base_asset", "quote_asset", "tick_size", "lot_size", "status",
    )


# Jobs over a table folder -------------------------------------------------

def load_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return trades_from_log(read_table(spark, base_dir, "trade_log"))


def staged_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean trades, parsed once and staged, for jobs that read them along several branches."""
    return staged(load_trades(spark, base_dir), "clean-trades")


def trades_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean trades of the whole log (the batch form of the ingest stream)."""
    return load_trades(spark, base_dir)


def trades_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_from_log(read_table(spark, base_dir, "trade_log"))


def trades_parse_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return strict_from_log(read_table(spark, base_dir, "trade_log"))


def trades_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_with_markets(load_trades(spark, base_dir), read_table(spark, base_dir, "markets"))
