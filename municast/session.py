"""Session settings the jobs rely on, and where jobs may write scratch output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for running the jobs: UTC timestamps, strict casts, adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Payload bodies can be megabytes each: small Arrow batches bound the
    # memory a Python worker holds while it decompresses them.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Count each file as 1 MB of work when packing input splits: small hourly
    # files share tasks, and a few mid-sized files still split by row group.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    # List up to a thousand partition folders on the driver instead of
    # launching a listing job per read of a run-partitioned output.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session (runtime settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a ``local`` master, whose driver and executors are one process, may
    leave it unset: it gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="municast-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a shared folder "
            "visible to every executor"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/municast/{name}/{uuid.uuid4().hex}"
