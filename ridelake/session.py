"""Session helpers: building a session for command-line runs and finding
shared folders (checkpoints, scratch areas) from the session's own settings."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for; a cluster's own defaults win where set.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ridelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A session without one
    (a test, a laptop) gets the warehouse folder's ``_checkpoints``
    subfolder, which is then registered with the context.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_area(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the session's warehouse.

    The warehouse folder is shared storage on a cluster, so tables written
    here are visible to every executor and survive executor loss.
    """
    base = spark.conf.get("spark.sql.warehouse.dir")
    return _join(base, f"ridelake_runs/{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, child: str) -> str:
    if base.startswith("file:"):
        base = base[len("file:"):]
        while base.startswith("//"):
            base = base[1:]
    return base.rstrip("/") + "/" + child if "://" in base else os.path.join(base, child)
