"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Instants print and compare in UTC; adaptive execution coalesces small
    shuffle partitions and splits skewed join partitions (one front-desk
    member refers a large share of all referrals, and a third of some join
    keys are null).
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh private folder; a cluster session must name a
    shared folder, because a machine-local path is invisible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        sc = spark.sparkContext
        configured = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="refwatch-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
