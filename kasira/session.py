"""Session helpers: where a job may write, and sensible defaults for a new session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate or published tables place them under this
    folder, which on a cluster is a shared file system every executor can reach.
    A local session without the setting gets a fresh scratch folder of its own;
    a cluster session without it is refused, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster session"
            )
        root = tempfile.mkdtemp(prefix="kasira-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job under the shared root; a new one per run unless ``fresh`` is False."""
    base = f"{shared_root(spark)}/kasira/{name}"
    if fresh:
        base = f"{base}/{uuid.uuid4().hex}"
    if base.startswith("/") or base.startswith("file:"):
        os.makedirs(base.removeprefix("file:"), exist_ok=True)
    return base


def build_session(app: str = "kasira", master: str | None = None, partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE on, UTC, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark
