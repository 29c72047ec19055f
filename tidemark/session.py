"""Session settings the jobs rely on."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_staged: dict[str, SparkSession] = {}  # folders written by `staged` in this process


def use_utc(spark: SparkSession) -> None:
    """Render and parse zone-less timestamps as UTC.

    Window grids are computed in epoch microseconds and do not depend on the
    zone, but `date_format` and casts of strings without an offset do.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    A cluster names it in `spark.checkpoint.dir` or with `setCheckpointDir`;
    that folder is used as is.  Only a local session, whose executor is this
    machine, may go without: a fresh temporary folder is made for it.  On a
    cluster a temporary folder would scatter over the executors' own disks,
    so a missing setting is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise RuntimeError(
            f"spark.checkpoint.dir is not set and the master is {master}: name a folder that "
            "all executors share, for example on the cluster's file system")
    path = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable when only the setting names the folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))


def job_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for one job's state or tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder in the shared folder; what is written there is deleted when the process ends."""
    path = f"{job_dir(spark, name)}/{uuid.uuid4().hex}"
    _staged[path] = spark
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    A plan that reads one input along several branches (the split scans read
    the trades for per-key statistics, per-bucket summaries and the rows
    themselves) would otherwise parse the input once per branch.  The staged
    table is written to a fresh folder, survives the loss of executors, and
    is read back with column pruning and filter pushdown.  `unstage` removes
    it as soon as it is no longer read; what is left goes when the process ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    back._staged_path = path
    return back


def unstage(*tables: DataFrame) -> None:
    """Delete tables that `staged` returned; later reads of them fail."""
    for table in tables:
        _delete(table._staged_path)


def unstage_all() -> None:
    """Delete every table this process has staged and not yet removed."""
    for path in list(_staged):
        try:
            _delete(path)
        except Exception:  # the session may have ended already; its folder then stays
            _staged.pop(path, None)


def _delete(path: str) -> None:
    spark = _staged.pop(path, None)
    if spark is None:
        return
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


atexit.register(unstage_all)
