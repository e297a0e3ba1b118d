"""Where jobs keep the tables they write.

Jobs that store a table (the hourly rollup, the snapshot table, stream sinks
and checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session with no such setting gets a
fresh folder of its own; a cluster session without one is refused, since a
machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, from the session's checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomheat-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return "%s/%s-%s" % (work_root(spark).rstrip("/"), name, uuid.uuid4().hex[:12])


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder."""
    work_root(df.sparkSession)
    return df.checkpoint()
