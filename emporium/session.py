"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this package is written for. Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions and turns
# sort-merge joins into broadcast joins once a side proves small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (distinct orders per customer, per-day totals) can grow
    # large; RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "emporium",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is read from the session. A
    local session without one gets a fresh private folder, so tests work out
    of the box; a cluster session without one is an error, because a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base and spark.conf.get("spark.checkpoint.dir", None):
        # Named as a session setting only: hand it to the context so checkpoints use it.
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="emporium-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts) if parts else base


def warehouse_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the session's warehouse folder (``spark.sql.warehouse.dir``)."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts) if parts else base
