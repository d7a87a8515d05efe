"""Spark session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion by measured
# size) and ANSI casts, so that a strict parse of bad provider text raises.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "hearthlens", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write raw tables, marts and stream checkpoints below it, so every
    executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/hearthlens/{purpose}-{uuid.uuid4().hex[:12]}"
