"""Session helpers: the shared checkpoint folder and fresh per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that reliable checkpoints go to.

    It is read from the session (``spark.checkpoint.dir`` or a directory already set on the
    context). Only a local-mode session with none configured gets a private temporary folder;
    a cluster session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tallyhouse-{label}-{uuid.uuid4().hex[:12]}"


# Settings for large clusters (hundreds of executors, tens of terabytes): start with many
# shuffle partitions and let adaptive execution coalesce them to ~256 MB, split skewed
# partitions in joins, broadcast only what measures small at run time, and read files in
# 256 MB splits; checkpoint data that no job references any more is deleted by Spark. Pass
# them to ``SparkSession.builder.config(map=...)``.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
