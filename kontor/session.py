"""Session helpers: checkpoint and scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is
    used as is.  Only a local-mode session without one gets a fresh private
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kontor-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint folder for tables a job writes."""
    root = checkpoint_dir(spark)
    return os.path.join(root, "kontor-scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and read it back.

    Cuts the lineage so later branches reuse the rows instead of recomputing
    them, and a lost executor re-reads a file rather than re-running the job.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
