"""Spark session settings and the shared work folder used for checkpoints and models."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and coalesces
# partitions at run time, skew-join splitting protects against one hot key, and
# RocksDB keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shabda",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir``, which can only be given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming progress, saved models and intermediate tables all live
    below it, so every executor can reach them. When the setting is missing and the
    session runs in local mode (where the machine's disk is the shared storage), a
    fresh folder is created and recorded in the session; on a cluster a missing
    setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shabda-checkpoints-"))
    return str(spark.sparkContext.getCheckpointDir()).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), *parts)


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the checkpoint root for one run of a job."""
    return work_path(spark, "runs", f"{prefix}-{uuid.uuid4().hex[:12]}")
