"""Session helpers: where a job may write, and safe defaults for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When the setting is
    missing and Spark runs in local mode, a fresh folder under the system
    temporary directory is registered as the checkpoint folder; on a cluster
    a missing setting is an error, because machine-local folders are not
    shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cragpulse-checkpoint-"))
        root = sc.getCheckpointDir()  # Spark adds a folder of its own; later calls find the same one
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one job's output."""
    return os.path.join(checkpoint_root(spark), "cragpulse", name, uuid.uuid4().hex)

