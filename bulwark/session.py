"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that results depend on: UTC wall clock for timestamp parsing and
# calendar-day ages; a repeated key in one JSON record must not make its whole
# page unreadable (the last value counts).
RESULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Adaptive execution for skew and partition coalescing.
DEFAULT_CONF = {
    **RESULT_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "bulwark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Switch a session to the settings that results depend on."""
    for key, value in RESULT_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stores, staged increments and stream checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (it
    must be on shared storage).  Only a local-mode session without that
    setting gets a fresh folder of its own, which is then recorded as the
    session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that keep stores or checkpoints")
    folder = tempfile.mkdtemp(prefix="bulwark-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty sub-folder of the work folder for one run of one job."""
    root = work_dir(spark)
    token = os.urandom(6).hex()
    return f"{root}/{name}-{token}"
