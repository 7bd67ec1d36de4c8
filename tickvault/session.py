"""Session settings and shared scratch locations.

Jobs never own the session: callers pass one in.  Each job pins the session
time zone to UTC, because every time in the lake is an epoch instant.
Intermediate tables and stream checkpoints live under the cluster's shared
checkpoint directory (``spark.checkpoint.dir``); a private one is set only when
the session has none and runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def builder(app: str = "tickvault", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        # Keyed stream state (first deliveries, last trade per second) grows with
        # distinct keys: keep it in RocksDB on local disk with changelog checkpoints.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC times and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's directory).  Only a
    local-mode session without one gets a private directory; a cluster session
    without one is a configuration error, since executors cannot share a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tickvault-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint directory; Spark makes the folder when it writes there."""
    return f"{checkpoint_root(spark)}/tickvault/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    Unlike a cached table, it cannot come out differently when an executor is lost and its part is computed again.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
