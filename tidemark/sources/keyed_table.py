"""Parquet tables that are merged into by key.

Rows lie in `PARTS` parts by the hash of their key.  A merge rewrites only the parts
that hold a changed key: it writes them as a new version, marked as done at the
end.  The table is the newest done version of each part, so readers never see a
half-written one, a failed run leaves the table as it was, and running a merge again
gives the same rows.  One job at a time may write a table.  Versions that newer ones
have replaced stay until somebody deletes them.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import staged, unstage

PARTS = 32
PART = "__part"


def _files(spark: SparkSession, path: str):
    """Hadoop's file system and path class for a table."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    return hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def _parts(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The number of the newest done version, and the newest folder of each part."""
    fs, hadoop = _files(spark, path)
    found = lambda pattern: [str(x.getPath()) for x in fs.globStatus(hadoop(f"{path}/{pattern}")) or []]
    number = lambda folder: int(re.search(r"/version-(\d+)/", folder)[1])
    done = {number(x) for x in found("version-*/DONE")}
    newest = {}
    for folder in sorted(found(f"version-*/{PART}=*"), key=number):
        if number(folder) in done:
            newest[int(folder.rsplit("=", 1)[1])] = folder
    return max(done, default=0), newest


def _read(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame | None:
    version, newest = _parts(spark, path)
    if not version:
        return None
    schema = T.StructType.fromJson(json.loads(spark.read.text(f"{path}/version-{version}/DONE", wholetext=True).first()[0]))
    folders = [folder for part, folder in newest.items() if only is None or part in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _write(df: DataFrame, path: str, changed: list[int]) -> None:
    """Write the rows of all changed parts as the next version; a part may have become empty."""
    spark = df.sparkSession
    fs, hadoop = _files(spark, path)
    folder = f"{path}/version-{_parts(spark, path)[0] + 1}"  # an interrupted write has left no DONE and is written over
    df.repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(folder)
    for part in changed:
        fs.mkdirs(hadoop(f"{folder}/{PART}={part}"))
    out = fs.create(hadoop(f"{folder}/DONE"), True)
    out.write(bytearray(df.drop(PART).schema.json().encode()))
    out.close()


def _dealt(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumn(PART, F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int"))


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as the last job left it; None if there is none yet."""
    return _read(spark, path)


def replace(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Put `df` in place of all rows and return the table."""
    _write(_dealt(df, keys), path, list(range(PARTS)))
    return current(df.sparkSession, path)


def merge(rows: DataFrame, path: str, keys: list[str], newest: str | None = None) -> DataFrame:
    """Insert rows, in place of those with the same keys.  `rows` has each key once.

    With the name of a column as `newest`, a stored row stays if it has the larger value there.
    """
    spark = rows.sparkSession
    rows = staged(_dealt(rows, keys), "merge")
    changed = [r[0] for r in rows.select(PART).distinct().collect()]  # PARTS at most
    table = _read(spark, path, changed)
    merged = rows
    if table is not None:
        merged = _dealt(table, keys).withColumn("__new", F.lit(False)).unionByName(rows.withColumn("__new", F.lit(True)))
        order = [F.desc_nulls_last(newest)] if newest else []
        first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order, F.desc("__new")))
        merged = merged.withColumn("__first", first).where("__first = 1").select(rows.columns)
    if changed or table is None:
        _write(merged, path, changed)
    unstage(rows)
    return current(spark, path)


def remove(gone: DataFrame, path: str, keys: list[str]) -> DataFrame | None:
    """Delete the rows whose keys are in `gone`."""
    spark = gone.sparkSession
    gone = staged(_dealt(gone.select(*keys).distinct(), keys), "remove")
    changed = [r[0] for r in gone.select(PART).distinct().collect()]
    table = _read(spark, path, changed)
    if table is not None and changed:
        _write(_dealt(table, keys).join(gone.drop(PART), keys, "left_anti").select(*table.columns, PART), path, changed)
    unstage(gone)
    return current(spark, path)
