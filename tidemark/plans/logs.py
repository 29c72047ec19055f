"""Jobs over an archived record log and its consumer commits."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timewin import window_start
from tidemark.sources.record_log import POSITION, dedup_positions
from tidemark.sources.tables import read_table

DEFAULT_INSTANT = datetime(2026, 1, 27, tzinfo=timezone.utc)


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's position per partition: the offset of its latest commit
    (largest committed_at, ties to the larger offset)."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed"))


def progress(log: DataFrame, commits: DataFrame) -> DataFrame:
    ends = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("highwater"))
    c = latest_commits(commits)
    j = c.join(ends, ["topic", "partition"], "left")
    return j.select("group_id", "topic", "partition", "committed", "log_start", "highwater",
                    (F.col("highwater") - F.col("committed")).alias("lag"))


def offsets_for_times(log: DataFrame, instant) -> DataFrame:
    """Per partition, the first offset whose record time is at or after `instant`."""
    at = F.lit(instant).cast("timestamp")
    after = F.when(F.col("timestamp") >= at, F.col("offset"))
    return log.groupBy("topic", "partition").agg(
        F.min(after).alias("offset"), F.min_by("timestamp", after).alias("timestamp"))


def seek_from_commits(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Records from each group's committed position onward, one copy per position.

    The positions table has one row per group and partition; the join on
    (topic, partition) with `offset >= committed` lets the planner broadcast
    it when its measured size allows.
    """
    pos = latest_commits(commits)
    recs = dedup_positions(log.select(*POSITION, "timestamp", "key", "value"))
    j = recs.join(pos, (recs["topic"] == pos["topic"]) & (recs["partition"] == pos["partition"])
                  & (recs["offset"] >= pos["committed"]))
    return j.select(pos["group_id"], recs["topic"], recs["partition"], recs["offset"],
                    recs["timestamp"], recs["key"], recs["value"])


def partition_profile(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("positions"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.sum(F.octet_length("value")).cast("long").alias("value_bytes"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )


def header_entries(log: DataFrame) -> DataFrame:
    h = dedup_positions(log.select(*POSITION, "headers"))
    e = h.select(*POSITION, F.posexplode("headers").alias("position", "_h"))
    return e.select(*POSITION, F.col("position").cast("int").alias("position"),
                    F.col("_h.key").alias("header_key"), F.col("_h.value").alias("header_value"))


def arrival_counts(log: DataFrame, size="1m") -> DataFrame:
    """Records and bytes per topic and arrival-time window, one copy per position."""
    r = dedup_positions(log.select(*POSITION, "timestamp", F.octet_length("value").alias("_bytes")))
    return r.groupBy("topic", window_start(F.col("timestamp"), size).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bytes").cast("long").alias("value_bytes"))


def _log(spark, base_dir):
    return read_table(spark, base_dir, "trade_log")


def log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_positions(_log(spark, base_dir))


def log_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress(_log(spark, base_dir), read_table(spark, base_dir, "offset_commits"))


def log_offsets_for_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return offsets_for_times(_log(spark, base_dir), DEFAULT_INSTANT)


def log_seek_from_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return seek_from_commits(_log(spark, base_dir), read_table(spark, base_dir, "offset_commits"))


def topic_partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return partition_profile(_log(spark, base_dir))


def log_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return header_entries(_log(spark, base_dir))


def arrival_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrival_counts(_log(spark, base_dir))
