"""Replaying a stored table as a stream, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_dir, staged, unstage

AT = "_at"  # as a number, as Parquet keeps no bounds of Spark's timestamps


def replayed(df: DataFrame, time: str, steps: int) -> DataFrame:
    """A stream of `df` in about `steps` micro-batches of similar size, cut by the column `time`.

    Streams read files by age, so the steps are written one after another.  Rows within a step have no order.
    The rows are staged in order of time, so that each step reads little more than its own.
    """
    spark = df.sparkSession
    micros = F.coalesce(F.unix_micros(time), F.lit(0))
    table = staged(df.withColumn(AT, micros).sortWithinPartitions(AT), "replay-rows")
    cuts = F.percentile_approx(F.unix_micros(time), [i / steps for i in range(1, steps)], 10_000)
    borders = sorted(set(table.agg(cuts).first()[0] or [])) if steps > 1 else []
    path = scratch_dir(spark, "replay")
    files = -(-len(table.inputFiles()) // steps) or 1
    for step, (low, high) in enumerate(zip([None, *borders], [*borders, None])):
        part = table
        if low is not None:
            part = part.where(F.col(AT) > low)
        if high is not None:
            part = part.where(F.col(AT) <= high)
        part.drop(AT).repartition(files).write.parquet(f"{path}/step={step:05d}")
    unstage(table)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", files).parquet(f"{path}/step=*")
