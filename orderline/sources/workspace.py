"""Where jobs write: a shared folder named by the session.

Tables, logs and stream progress are written under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  Each
run takes a fresh sub-folder, so a rerun never overwrites a path that a
running plan reads.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured and Spark runs in local mode (tests, a laptop),
    a private temporary folder becomes the checkpoint folder.  On a cluster an unset
    folder is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: reliable checkpoints go under the shared root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_run_id(label: str) -> str:
    """A run id that no earlier run of a log has."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/orderline/{new_run_id(label)}"
