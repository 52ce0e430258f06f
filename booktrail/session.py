"""Spark session settings for the load and report jobs."""

from __future__ import annotations

import gc
import os

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from real
# sizes (broadcasting only sides measured small) and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.retainedExecutions": "5",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "booktrail", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Where the session names none, a folder in its warehouse is set, which
    executors share as well.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir() if hasattr(
            spark.sparkContext, "getCheckpointDir") else None
    if not current:
        current = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"_checkpoints-{os.urandom(6).hex()}")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for a job's intermediate table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that finished steps of a job still hold on the executors.

    Spark deletes shuffle files once nothing refers to them any more, which its
    driver notices only when it collects garbage.
    """
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()
