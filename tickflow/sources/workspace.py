"""Where jobs keep checkpoints, intermediate tables and sink output.

Everything lives under the session's spark.checkpoint.dir, the shared folder
a cluster names for reliable checkpoints.  Only a local-mode session that has
none gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's spark.checkpoint.dir (set to a fresh temporary folder only in local mode)."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.conf.get("spark.master", None) or (sc.master if sc is not None else "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tickflow jobs")
    root = tempfile.mkdtemp(prefix="tickflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job `name`, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tickflow-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of an intermediate that later steps read more than once.

    The rows are written once as a Parquet table in a fresh folder under the
    checkpoint root and read back, so each reader scans only the columns it
    needs and a lost executor never forces recomputing the whole lineage.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
