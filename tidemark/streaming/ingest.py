"""Streaming ingest of the trade record log into a clean trade table.

Each micro-batch is parsed and split into valid trades and rejects.  Trades
are reduced to one row per log position and first arrival per trade_id:
within the batch by arrival order, and against earlier batches by the keys those
have left.  Keys are kept by hour of arrival, and a batch reads only the hours
from `RETRY_HOURS` before its own first record on, so its cost does not grow with
the table.  Every batch writes its own `batch=<id>` folders in overwrite mode, so
a batch replayed after a failure replaces its own output instead of adding to it;
the checkpoint records which batches are done, so a restarted query continues
where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions.trades import parse_trades
from tidemark.plans.trades import TRADE_COLUMNS, first_arrivals
from tidemark.sources.record_log import POSITION

RETRY_HOURS = 1  # a record sent again later than this counts as a new one
KEY_COLUMNS = [*POSITION, "trade_id"]


def _hour(arrival: str = "arrival"):
    return F.floor(F.unix_seconds(arrival) / 3600)


def _earlier_keys(spark: SparkSession, path: str, batch_id: int, hours: range) -> DataFrame | None:
    """Keys of other batches that arrived in the given hours."""
    wanted = ",".join(str(h) for h in hours)
    try:
        keys = spark.read.option("basePath", path).parquet(f"{path}/hour={{{wanted}}}")
    except AnalysisException:  # no batch has written there yet
        return None
    return keys.where(F.col("batch") != batch_id).select("rejected", *KEY_COLUMNS)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def ingest_batch(batch: DataFrame, batch_id: int, trades_path: str, rejects_path: str) -> dict[str, int]:
    """Write one micro-batch; returns how many of its records were kept, rejected, and duplicates.

    Rejects have the stored value and the first reason.  The counts come from the
    writes themselves.  Keys go to a folder beside the trades, `<trades_path>-keys`.
    """
    spark, keys_path = batch.sparkSession, trades_path.rstrip("/") + "-keys"
    log = batch.select(*POSITION, F.col("timestamp").alias("arrival"), "value", F.col("value").alias("raw"))
    parsed = parse_trades(log, "raw", keep=[*POSITION, "arrival", "value"])
    rec = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
    seen, kept, refused = Observation(), Observation(), Observation()
    try:
        first, last = rec.agg(F.min(_hour()), F.max(_hour())).first()
        earlier = None if first is None else _earlier_keys(spark, keys_path, batch_id, range(first - RETRY_HOURS, last + 1))

        rejects = rec.where("reason is not null").dropDuplicates(POSITION)
        trades = first_arrivals(rec.observe(seen, F.count(F.lit(1)).alias("records")).where("reason is null"))
        if earlier is not None:
            rejects = rejects.join(earlier.where("rejected"), POSITION, "left_anti")
            taken = earlier.where("not rejected")
            trades = trades.join(taken, POSITION, "left_anti").join(taken.where("trade_id is not null"), "trade_id", "left_anti")
        rejects = rejects.select(*POSITION, "arrival", "value", "reason")
        _write_batch(rejects.observe(refused, F.count(F.lit(1)).alias("rejected")), rejects_path, batch_id)
        _write_batch(trades.select(*TRADE_COLUMNS).observe(kept, F.count(F.lit(1)).alias("kept")), trades_path, batch_id)

        written = [spark.read.parquet(os.path.join(path, f"batch={batch_id}")) for path in (trades_path, rejects_path)]
        keys = written[0].select(*KEY_COLUMNS, F.lit(False).alias("rejected"), "arrival").union(
            written[1].select(*POSITION, F.lit(None).cast("string"), F.lit(True), "arrival"))
        (keys.select(*KEY_COLUMNS, "rejected", _hour().alias("hour"), F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(keys_path))
    finally:
        rec.unpersist()
    counts = {**seen.get, **kept.get, **refused.get}
    return counts | {"duplicates": counts["records"] - counts["kept"] - counts["rejected"]}


def start_ingest(log_stream: DataFrame, trades_path: str, rejects_path: str, checkpoint: str,
                 trigger: dict | None = None, on_batch: Callable[[int, dict[str, int]], None] | None = None):
    """Start the ingest query; `trigger` defaults to processing what is available, then stopping.

    `on_batch` is called with each batch's number and counts once it is written.
    """
    def ingest(df: DataFrame, batch_id: int) -> None:
        counts = ingest_batch(df, batch_id, trades_path, rejects_path)
        if on_batch:
            on_batch(batch_id, counts)

    writer = log_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
