"""Session settings and shared work folders.

Trip times are wall-clock values without a zone; the jobs read them as UTC, so every entry point
pins the session time zone to UTC before building a plan.

Folders that jobs write to (materialised tables, stream checkpoints, landing zones) live under the
shared folder the cluster names in ``spark.checkpoint.dir``. On a cluster the setting is required;
only a single-machine (``local``) session without it gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Read and write wall-clock trip times as UTC instants, and accept JSON objects that repeat a name."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session with no shared folder configured: its own temporary folder
        # is reachable by all of its executors, so it becomes the session's checkpoint folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fareway-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
            "or pass an explicit path"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fareway/{name}-{uuid.uuid4().hex[:12]}"
