"""Session helpers: a tuned local session for tests and a shared scratch root for sinks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Parts that Spark writes rows to as it reads them.  With more, a task first holds all rows that it read.
DIRECT_PARTS = 200


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "metavault") -> SparkSession:
    """Return a session configured the way the library expects.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is pinned to UTC so timestamps read the same
    everywhere; the web UI stays off for batch runs.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def direct_parts(spark: SparkSession) -> int:
    """The most parts a shuffle may have for its tasks not to hold the rows that they read."""
    return int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", str(DIRECT_PARTS)))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach
    (HDFS, object storage).  Only a local-mode session without the setting
    gets a fresh temporary folder, which is then registered as its
    checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="metavault-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_root(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """Return the local file-system path of a ``file:`` or scheme-less path, else None."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return os.path.abspath(rest)
    if "://" in path:
        return None
    return os.path.abspath(path)
