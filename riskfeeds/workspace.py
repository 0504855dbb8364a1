"""Where jobs write their own tables when the caller names no folder.

Jobs keep intermediate and result tables under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. When a local
session has none, one is created for it.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="riskfeeds-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder path for one run of a job (not created until written)."""
    return os.path.join(checkpoint_root(spark), "riskfeeds", f"{name}-{uuid.uuid4().hex}")
