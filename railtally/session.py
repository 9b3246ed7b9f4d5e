"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session zone (no daylight-saving shifts on wall-clock times),
# ANSI arithmetic, adaptive execution with skew-join splitting and partition coalescing.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "railtally",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Folder for tables a job writes to cut lineage or to hand results between steps.

    It is the cluster's shared checkpoint folder (`spark.checkpoint.dir`). Only a local-mode
    session without one gets a fresh temporary folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="railtally-")
    spark.sparkContext.setCheckpointDir(folder)
    folder = spark.sparkContext.getCheckpointDir() or folder
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cluster_conf(total_cores: int, input_bytes: int,
                 target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings for a cluster run over `input_bytes` of stop files on `total_cores` cores.

    Shuffle partitions start at about one per 256 MB of input (at least two waves of tasks), and
    adaptive execution coalesces small ones and splits skewed ones at run time; scan splits
    follow the same size, so one task never reads more than a few row groups.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes":
            str(4 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
