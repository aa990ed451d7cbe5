"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the job relies on: UTC wall clock, ANSI arithmetic, adaptive
# execution with skew splitting (also where the split join is followed by an
# aggregate on the same key, at the price of one more shuffle), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "churnwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Stage tables written by the convenience entry points go below it, so they
    survive the loss of any executor.  The folder must be set on the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), except in
    local mode.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        # Driver and executors are one process here, so a folder of this machine is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnwise-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stage tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/churnwise/{label}-{uuid.uuid4().hex[:12]}"
