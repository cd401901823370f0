"""Session helpers: where jobs keep checkpoints and written tables.

Jobs that cut lineage, land tables or run streams need a folder every
executor can reach. It comes from the session: the SparkContext checkpoint
folder if one is set, else the ``spark.checkpoint.dir`` setting. Each run
writes under a fresh sub-folder, so runs never overwrite each other and no
job ever deletes a path it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a cluster when none is configured; a local-mode session without
    one gets a fresh folder on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured and sc.master.startswith("local"):
        # A local-mode session runs every task on this machine, so a fresh
        # local folder is shared by all of them.
        configured = tempfile.mkdtemp(prefix="beatflow-")
    if not configured:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "location every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder and persist it.

    Used before iterative work (model fitting reads its input many times): a lost
    executor re-reads the written table instead of re-running the scan, parse and
    de-duplication. Raises where a cluster has no shared folder.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
