"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall-clock times, adaptive execution with
# skew splitting and runtime broadcast of small join sides, and a code-size
# limit matching the JVM's: the line classifiers and time parsing fuse into
# large generated methods, and a method above 8000 bytes of bytecode is never
# JIT-compiled, so such a stage runs faster with per-operator code.
RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data, from ``spark.checkpoint.dir``.

    The setting belongs to the deployment: driver and executors must all reach
    the folder.  Only a local session, where they share one disk, may leave it
    unset; a new temporary folder is then used and recorded in the session.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the shared folder."""
    return os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` (compressed Parquet).

    The heaviest shuffles (the bronze dedupe, the fact build) carry roughly the
    input size, so the initial shuffle width targets ``partition_bytes`` per
    task and adaptive execution coalesces small partitions from there; scan
    splits use the same size.  Apply with ``spark.conf.set`` before the jobs.
    """
    partitions = max(200, -(-int(input_bytes * 3) // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }
