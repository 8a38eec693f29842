"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the models assume. Adaptive execution re-plans joins from runtime
# sizes, splits skewed join partitions, and coalesces small shuffle partitions.
# Only a join side that is measured small is broadcast: estimates from the size of
# compressed files are far too low, and every broadcast table passes through the
# driver. A task is dealt 16 MB of shuffled rows, which take about ten times that in
# memory: its share then stops growing with the tables early, and hot keys are split.
# Tables of many folders are listed by few tasks. UTC keeps stored wall-clock times unshifted.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs need to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor must reach it, so jobs stage tables and keep stream
    progress there. It is read from the session. Only a session whose executors
    all run inside this process gets a folder of its own where none is set.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="arrears-shared-")
        # The setting itself is fixed once a session runs; the context keeps the folder instead.
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/arrears/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared folder when the
    context was started without one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
