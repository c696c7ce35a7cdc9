"""Session helpers: table loading and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for written tables and checkpoints.

    On a cluster this is the checkpoint folder the cluster names in
    ``spark.checkpoint.dir``. When none is set, a local session gets a fresh
    local folder; on a cluster this raises, as executors would not see one.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            base = tempfile.mkdtemp(prefix="lakeward-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/lakeward/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written under the shared folder and read back.

    Unlike a checkpoint, the result carries nothing of the plan that made it.
    Loops need this: what Spark infers about a checkpoint grows with every round.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, computed once for all jobs inside the ``with`` block."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
