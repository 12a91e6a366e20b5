"""Session settings the library relies on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Bar times carry no zone.  Formatting and day extraction must not shift them,
# so every session the library touches runs in UTC.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A task that reads a log may hold its whole part before the shuffle.  Parts of the default 128 MB of
    # compressed files would need gigabytes for that.
    "spark.sql.files.maxPartitionBytes": "32m",
    # A few thousand partition folders are listed faster by the driver than by a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints go below it, never into a
    machine-local temporary folder, so a lost executor does not lose them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object store or HDFS folder) before running jobs that write"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/barhouse/{label}-{uuid.uuid4().hex}"


def default_partitions(spark: SparkSession) -> int:
    """Partition count for explicit range shuffles: the session's shuffle width."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
