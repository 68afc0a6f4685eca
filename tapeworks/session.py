"""The shared work folder of a session.

Jobs never create their own session; callers pass one in. On a cluster the
shared work folder is the one the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    created and registered as the checkpoint directory, so that local runs and
    tests behave like a cluster run. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_SETTING, None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tapeworks-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work folder for one run's output.

    Runs never write into an earlier run's folder, so nothing written before
    is deleted or overwritten.
    """
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
