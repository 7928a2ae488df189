"""Where jobs write their outputs and checkpoints.

Outputs go under ``spark.duesbook.outputRoot`` when set, else under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared, fault-tolerant file
system on a real cluster).  Each run writes into a fresh sub-folder, so a job
never overwrites a path another job is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    return v or None


def checkpoint_root(spark: SparkSession) -> str:
    root = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that materialize intermediate results "
            "need a shared folder for them")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    return (_conf(spark, "spark.duesbook.outputRoot") or checkpoint_root(spark) + "/duesbook-output").rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_folders(spark: SparkSession, path: str, finished: bool = False) -> list[str]:
    """Names of the folders in ``path``, none if it does not exist; with ``finished``, only
    those whose writing has ended."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    p = hadoop.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = [s.getPath() for s in fs.listStatus(p) if s.isDirectory()]
    return [f.getName() for f in found if not finished or fs.exists(hadoop.Path(f, "_SUCCESS"))]


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so a lost executor does not recompute
    (or re-sample) everything upstream, and the result is the same on every use."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
