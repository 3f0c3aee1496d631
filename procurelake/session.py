"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC calendar dates, adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing), shuffles and files
# cut into small partitions, as a task may hold the rows of one in several sorts and hash
# tables at once, and small batches for Python, so that long texts don't fill its memory.
# Shuffles start with many partitions, which are then merged up to the advised size;
# with few, each one would grow with the data.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# For every Parquet table that the library writes. A row group is read by a single task,
# so with the usual 128 MB a task could get several million orders.
PARQUET_OPTIONS = {"parquet.block.size": str(16 * 1024 * 1024)}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library expects to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "procurelake", **conf) -> SparkSession:
    """Create (or reuse) a session with the library's settings and the UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must materialise intermediate tables, landing files or streaming
    checkpoints write below it, so every executor and a restarted driver see the
    same files. It is never a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return configured.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/procurelake/{purpose}/{uuid.uuid4().hex}"
