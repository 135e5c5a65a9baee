"""Shared scratch space: where jobs put what they write when the caller names
no path, and where small intermediate results are checkpointed.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh temporary folder
of its own, which then also becomes its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's outputs")
    root = tempfile.mkdtemp(prefix="velodock-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run used, under the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For small aggregates referenced several times downstream: without it,
    every reference would recompute the window and shuffles behind them.
    The checkpoint lives in the shared checkpoint folder, so it survives the
    loss of an executor.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, for results that several outputs use."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
