"""Where jobs keep the tables they write: a shared folder named by the cluster.

Written tables live under ``spark.checkpoint.dir``, the shared location every
executor can reach. The setting is read from the session; only a local-mode
session without one gets a private folder, so tests and single-machine runs
work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="starling-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run of a job, unique per call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starling/{label}-{uuid.uuid4().hex[:12]}"
