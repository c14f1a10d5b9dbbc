"""Spark session settings and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every chatsieve job relies on: UTC timestamps (arrival days and
# hourly windows are UTC), adaptive execution so that shuffle sizes, skewed
# join keys and broadcast decisions are revised at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "chatsieve", extra: dict | None = None) -> SparkSession:
    """A local session for tests, benchmarks and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    settings["spark.driver.memory"] = "8g"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    one gets a fresh folder of its own; on a cluster a machine-local folder
    would not survive the loss of an executor, so the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="chatsieve-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root, for one run."""
    root = shared_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")
