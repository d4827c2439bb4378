"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which a
    cluster points at shared storage. A local session without one gets a temporary
    folder; on a cluster that would scatter the files over the machines' own disks, so
    there a missing setting is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = sc.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="clicklab-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark).rstrip('/')}/clicklab/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate tables of one run, in a fresh folder under :func:`checkpoint_root`.

    ``keep`` writes a result once, so that later steps scan a file instead of repeating
    the work, also after an executor is lost. ``drop`` removes a table that ``keep``
    wrote and that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = work_dir(spark, name)
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark._jvm
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(name)
