"""Spark session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs. They are session-scoped and cheap to
# set, so jobs apply them to whatever session they are given.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A CSV line of the wrong width must be detected even when only some of
    # its columns are selected.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    # Stored lines take some nine bytes each, and 200 in a hash table. Small
    # splits and shuffle partitions keep the memory of a task that groups them at a
    # few hundred MB, however large the tables are.
    "spark.sql.files.maxPartitionBytes": "8388608",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16777216",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Starting points for a large cluster (set when the session is built, e.g.
# with build_session(extra=CLUSTER_CONF)): shuffle partitions sized for
# terabytes of lines (adaptive execution coalesces small ones), a skew split
# threshold low enough to split a hot item's partition, and the RocksDB state store for the streaming monitor's dedupe state.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "536870912",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app: str = "pricetide", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session for running the jobs from a script or a test."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return apply_job_conf(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster it must be set (a machine-local folder would vanish with its
    executor). Only a local-mode session without one gets a fresh private
    folder, as tests do.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="pricetide-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for
    the tables one job run writes."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
