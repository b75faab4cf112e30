"""Session construction and shared work folders.

Jobs that write (sinks, stream checkpoints, staged tables) need a folder that
every executor can reach. On a cluster that is the folder named by the
``spark.checkpoint.dir`` setting, which must point at shared storage. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_BYTES = "8m"


def build_session(app_name: str = "millrace", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Shuffle partitions sized by data, not by count: AQE merges small ones
        # towards this size and splits skewed join partitions.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        # Streaming state (message ids seen, per-key aggregates) can outgrow
        # memory; RocksDB keeps it on local disk with checkpoints in shared storage.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # A JSON object may name a member twice; the last one counts.
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Reads ``spark.checkpoint.dir``; sets a temporary one only for a local-mode
    session where it is unset, and refuses to guess on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage (HDFS, S3, a shared mount)"
            )
        root = tempfile.mkdtemp(prefix="millrace-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    path = os.path.join(shared_root(spark), "millrace", f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Zips the package once per session and adds it with ``addPyFile``; a
    deployment that installs the package on every node does not need this.
    Workers also get their rows in batches of at most :data:`BATCH_BYTES`, as each
    task holds a batch or two on both sides.
    """
    import zipfile

    import millrace

    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    marker = "spark.millrace.shipped"
    if spark.conf.get(marker, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(millrace.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="millrace-pkg-"), "millrace.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(marker, "true")


def spread(df):
    """Round-robin a narrow input over the cluster's cores before heavy per-row work.

    A scan yields one task per file split; a small table stored as one row
    group is one task however many cores wait. Only inputs with fewer
    partitions than the default parallelism are spread, so large inputs keep
    their scan partitioning and pay no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
