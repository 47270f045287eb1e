"""Spark session defaults and the shared storage folder for written outputs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew-join handling splits hot keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of a run are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "churnlab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must see it, so written tables, saved models and stream
    progress live below it. It is read from the session and never invented
    here: a cluster names a shared folder, a test names a scratch one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_key(data_dir: str) -> str:
    """Short stable name for an input folder, used to keep outputs apart."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = os.path.basename(norm.rstrip("/")) or "data"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for an output derived from the tables in ``data_dir``."""
    return "/".join([storage_root(spark), "churnlab", dataset_key(data_dir), *parts])
