"""Session helpers: a sensible local session and the shared scratch folder.

Jobs that must cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder lives on
shared storage (HDFS, S3, ...), so executors and a restarted driver see it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "runway") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory set through
    ``SparkContext.setCheckpointDir``). When neither is set, a local-mode
    session (one machine, so a local folder is shared by every task) gets a
    new temporary folder; on a cluster the job fails instead, because a
    machine-local folder would not be seen by other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="runway-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to; returns it."""
    return checkpoint_root(spark)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
